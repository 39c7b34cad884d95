"""Split transactions into groups that share no rows, using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from caseledger.operators import skew
from caseledger.operators.changes import TABLE_ROW_KEY
from caseledger.operators.components import connected_components
from caseledger.workspace import materialize


def assign_replay_groups(changes: DataFrame) -> DataFrame:
    """Return each transaction's group ID, group size and replay order within the group.

    Transactions that modify the same row are connected, and each connected component forms a
    group. Groups can be replayed in parallel without splitting a transaction.
    """
    tx_rows_df = changes.select(*TABLE_ROW_KEY, col("tx_id").alias("node")).distinct()
    # Linking to each row's minimum tx_id yields the same components as linking every pair.
    min_tx_df = tx_rows_df.groupBy(*TABLE_ROW_KEY).agg(F.min("node").alias("root"))
    edges_df = skew.salted_lookup(
        tx_rows_df, min_tx_df, TABLE_ROW_KEY, spread_by="node"
    )
    components_df = connected_components(
        edges_df.select("node", "root")
    ).withColumnRenamed("node", "tx_id")
    transactions_df = (
        changes.groupBy("tx_id")
        .agg(F.min("seq").alias("first_seq"))
        .join(components_df, "tx_id", "left")
        .select("tx_id", coalesce("root", "tx_id").alias("group_id"), "first_seq")
    )
    ranked_df = skew.with_window_scans(
        materialize(transactions_df, "transactions"),
        ["group_id"],
        "first_seq",
        group_size=skew.total_sum_scan(lit(1)),
        earlier=skew.preceding_sum_scan(lit(1)),
    )
    replay_order = (col("earlier") + 1).alias("replay_order")
    return ranked_df.select("tx_id", "group_id", "group_size", replay_order)
