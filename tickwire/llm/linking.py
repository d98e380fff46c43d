"""Group documents into connected components using the links between deduplicated nodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwire.operators.components import connected_components
from tickwire.operators.groups import with_group_aggregates
from tickwire.sources.scratch import checkpoint_dataframe


def with_component_ids(nodes_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``least_id`` in each node's connected component."""
    components_df = nodes_df.join(connected_components(links_df), "node", "left")
    components_df = checkpoint_dataframe(
        components_df.withColumn("component", F.coalesce("component", "node"))
    )
    component_id = F.min("least_id").alias("component_id")
    return with_group_aggregates(
        components_df, ["component"], "node", component_id
    ).drop("component")
