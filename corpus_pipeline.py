"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///corpus hdfs:///prepared
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from custometry.llm.corpus import read_corpus
from custometry.llm.cotraining import cotrain
from custometry.llm.decontamination import drop_contaminated
from custometry.llm.mixing import cyclic_weights, plan_mix
from custometry.llm.queries import SOURCE_WEIGHTS, token_round_trip
from custometry.llm.simhash import drop_near_duplicates
from custometry.session import build_session
from custometry.sources.storage import resolve_output_dir

OUTPUT_DIR_CONF_KEY = "spark.custometry.corpusOutput"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the co-trained classifier labels high-quality and non-toxic."""
    return cotrain(docs, read_corpus(spark, sf_dir, "labels")).keep(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per SimHash near-duplicate group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to their source weights. Upsampled copies keep the original id."""
    return plan_mix(docs, cyclic_weights(SOURCE_WEIGHTS)).apply(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return each document's position in them."""
    return token_round_trip(docs, spark.conf.get(OUTPUT_DIR_CONF_KEY, None))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in `sf_dir`. Each stage reads the previous stage's Parquet output.

    Tables and token files are written to the directory set in `spark.custometry.corpusOutput`, which
    must be new. If that is unset, they are written to new directories under `spark.checkpoint.dir`.
    """
    output_dir = resolve_output_dir(
        spark, spark.conf.get(OUTPUT_DIR_CONF_KEY, None), "stages"
    )
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "out_dir", help="a new folder for the token files and the table of each stage"
    )
    arguments = parser.parse_args()
    run(
        build_session(settings={OUTPUT_DIR_CONF_KEY: arguments.out_dir}),
        arguments.data_dir,
    ).show()
