"""Quality jobs that learn from the loaded results.

* ``cutoff_classifier`` learns the instrument's POS/NEG/IND call from optical
  density, ratio and assay with a Spark ML decision tree (trained on the
  cluster, no data on the driver) and scores held-out wells.
* ``sample_link_groups`` groups sample ids and layout codes that occur in the
  same record block into connected components.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labsluice.operators.graph import connected_components
from labsluice.operators.lineage import ScratchArea

CALLS = ("POS", "NEG", "IND")


def cutoff_classifier(rows: DataFrame, max_depth: int = 6, seed: int = 7) -> DataFrame:
    """Train on even line positions, score odd ones; returns result and predicted call."""
    r = (rows.select("_file", "_pos", "assay", F.col("result"),
                     F.col("od").try_cast("double").alias("_od"),
                     F.col("s_co").try_cast("double").alias("_ratio"))
         .where(F.col("_od").isNotNull() & F.col("_ratio").isNotNull()
                & F.col("result").isin(*CALLS))
         .withColumn("_assay", F.coalesce("assay", F.lit(""))))
    train = r.where(F.pmod("_pos", F.lit(2)) == 0)
    test = r.where(F.pmod("_pos", F.lit(2)) == 1)
    label = StringIndexer(inputCol="result", outputCol="_label", stringOrderType="alphabetAsc")
    assay = StringIndexer(inputCol="_assay", outputCol="_assay_i", handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["_assay_i"], outputCols=["_assay_v"], handleInvalid="keep")
    feats = VectorAssembler(inputCols=["_od", "_ratio", "_assay_v"], outputCol="_features")
    tree = DecisionTreeClassifier(labelCol="_label", featuresCol="_features", maxDepth=max_depth,
                                  seed=seed, predictionCol="_pred")
    model = Pipeline(stages=[label, assay, onehot, feats, tree]).fit(train)
    labels = model.stages[0].labelsArray[0]
    back = IndexToString(inputCol="_pred", outputCol="predicted", labels=labels)
    scored = back.transform(model.transform(test))
    return scored.select("_file", F.col("_pos").cast("long").alias("_pos"), "result", "predicted")


def sample_link_groups(blocks: DataFrame, out_dir: str) -> DataFrame:
    """Connected components of (trimmed sample id, layout) pairs of record blocks.

    The result is written to ``out_dir`` and returned read back; the rounds'
    intermediate folders are removed once it is written.
    """
    spark = blocks.sparkSession
    scratch = ScratchArea(spark, "sample-link-groups")
    try:
        edges = blocks.select(F.trim("sample_id").alias("src"), F.col("layout").alias("dst"))
        comp = connected_components(edges, scratch)
        sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
        result = comp.join(sizes, "component").select(
            "node", F.col("component").alias("group_id"), "group_size")
        result.write.mode("errorifexists").parquet(out_dir)
    finally:
        scratch.close()
    return spark.read.parquet(out_dir)
