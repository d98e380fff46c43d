"""News analytics: article sentiment and its relationship to prices."""
