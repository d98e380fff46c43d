"""Query registry. Each query takes a SparkSession and a snapshot path and returns a DataFrame."""

from inspect import getmembers, isfunction

from tickwire.ingest import queries as ingest
from tickwire.learning import queries as learning
from tickwire.market import queries as market
from tickwire.news import queries as news
from tickwire.plans import queries as plans
from tickwire.quality import queries as quality
from tickwire.reports import queries as reports
from tickwire.streaming import queries as streaming

QUERIES = {
    name: function
    for module in (ingest, market, news, quality, reports, learning, plans, streaming)
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
