"""Read a snapshot's corpus tables and train classifiers on its labels."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwire.llm.language_id import LanguageModel, fit_language_model
from tickwire.llm.quality import RuleEnsemble, fit_quality_model
from tickwire.llm.toxicity import ToxicityModel, fit_toxicity_model
from tickwire.sources.snapshot import get_table_path


class HoldoutFold(NamedTuple):
    """Documents held out from training: those where ``crc32(doc_id) % modulus == remainder``."""

    modulus: int
    remainder: int

    def holds_out(self) -> Column:
        """Return a predicate matching this fold's documents. A null ``doc_id`` never matches."""
        checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
        return (checksum % self.modulus).eqNullSafe(self.remainder)


LANGUAGE_FOLD = HoldoutFold(5, 0)
TOXICITY_FOLD = HoldoutFold(5, 0)
QUALITY_FOLD = HoldoutFold(4, 2)


@dataclass(frozen=True)
class Corpus:
    """A snapshot with the tables ``documents``, ``labels``, ``embeddings`` and ``pages``."""

    spark: SparkSession
    snapshot: str

    def read(self, table_name: str) -> DataFrame:
        """Read a corpus table from Parquet."""
        return self.spark.read.parquet(get_table_path(self.snapshot, table_name))

    def language_model(self) -> LanguageModel:
        """Train a language identification model on the ``lang`` column of ``documents``."""
        return fit_language_model(
            self.read("documents").filter(~LANGUAGE_FOLD.holds_out())
        )

    def toxicity_model(self) -> ToxicityModel:
        """Train a toxicity classifier on the ``toxic`` column of ``labels``."""
        return fit_toxicity_model(
            self.read("documents"), self._training_labels("toxic", TOXICITY_FOLD)
        )

    def quality_model(self) -> RuleEnsemble:
        """Train a quality model on the ``quality`` column of ``labels``."""
        return fit_quality_model(
            self.read("documents"), self._training_labels("quality", QUALITY_FOLD)
        )

    def _training_labels(self, label_col: str, fold: HoldoutFold) -> DataFrame:
        labels_df = self.read("labels").filter(~fold.holds_out())
        return labels_df.select("doc_id", F.col(label_col).alias("label"))
