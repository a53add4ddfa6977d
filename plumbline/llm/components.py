"""Connected components by graph contraction (Bögeholz, Brand and Todor 2020).

In each iteration, tasks first convert their local edges into star graphs. Every node is then relabelled with its
lowest-ranked neighbour (including itself), which only merges connected nodes. Iterations alternate between ranking
nodes by value, which collapses the stars, and by a reseeded hash, which shrinks any graph by a constant factor on
average, so the number of iterations is logarithmic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, when, xxhash64

from plumbline.llm.frames import checkpoint_and_clean_shuffles
from plumbline.llm.kernels.links import as_stars


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` of the edges (``a``, ``b``) with a representative node of its component as ``label``.

    Self-loops are ignored.
    """
    edges_df = _simplify_edges(edges_df)
    label_maps = []
    while not edges_df.isEmpty():
        node_rank = _rank("node", len(label_maps))
        neighbour_rank = _rank("label", len(label_maps))
        neighbours_df = edges_df.selectExpr("stack(2, a, b, b, a) AS (node, label)")
        min_neighbour_df = neighbours_df.groupBy("node").agg(
            min_by("label", neighbour_rank).alias("label")
        )
        label = when(node_rank < neighbour_rank, col("node")).otherwise(col("label"))
        label_maps.append(
            checkpoint_and_clean_shuffles(min_neighbour_df.withColumn("label", label))
        )
        edges_df = _simplify_edges(
            rename(rename(edges_df, "a", label_maps[-1]), "b", label_maps[-1])
        )
    labels_df = label_maps.pop() if label_maps else edges_df.toDF("node", "label")
    while label_maps:
        labels_df = checkpoint_and_clean_shuffles(
            rename(label_maps.pop(), "label", labels_df)
        )
    return labels_df


def rename(df: DataFrame, node_col: str, labels_df: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its label, if it has one. Adaptive query execution handles join skew."""
    joined_df = df.join(labels_df.toDF(node_col, "new_name"), node_col, "left")
    return joined_df.withColumn(node_col, coalesce("new_name", node_col)).select(
        *df.columns
    )


def _rank(node_col: str, iteration: int) -> Column:
    return xxhash64(lit(iteration), node_col) if iteration % 2 else col(node_col)


def _simplify_edges(edges_df: DataFrame) -> DataFrame:
    distinct_df = (
        edges_df.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    return checkpoint_and_clean_shuffles(
        distinct_df.mapInArrow(as_stars, "a long, b long")
    )
