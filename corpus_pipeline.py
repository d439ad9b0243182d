"""Pipeline that turns raw documents into shuffled training shards.

Each stage consumes the previous stage's output. All but the last preserve the input schema, so extra columns pass
through. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from ratemill.llm.decontamination import drop_contaminated
from ratemill.llm.frames import materialize
from ratemill.llm.jaccard import JaccardJoin
from ratemill.llm.language import LanguageIdentifier, filter_by_language
from ratemill.llm.mixing import mix_sources, temperature_weights
from ratemill.llm.queries import N_SHARDS, read_corpus_table
from ratemill.llm.sharding import shuffle_into_shards


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the documents that are at least half in one of the corpus's labeled languages.

    Classification uses only the text, so a document's own label may be null or wrong. Null texts and texts without
    letters are dropped. If there are no labels to train on, all documents are dropped.
    """
    return filter_by_language(docs, LanguageIdentifier.fit(docs), min_score=0.5)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 0.8 Jaccard similarity of five-word shingles and keep the smallest id per cluster.

    Duplicate rows are collapsed into one. Documents without words match nothing and are kept.
    """
    return JaccardJoin(docs, shingle_words=5, threshold=0.8).representatives()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item.

    Null texts are kept, and duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window_words=10
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the largest mixture in which each source's share is proportional to the square root of its size.

    Null is treated as a separate source, and duplicate rows are counted individually.
    """
    return mix_sources(docs, temperature_weights(docs, exponent=0.5))


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and ``slot`` by uniform shuffle, replacing any existing columns with those names."""
    return shuffle_into_shards(docs, N_SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
