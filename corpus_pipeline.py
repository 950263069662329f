"""From raw documents to token ids: five stages, each reading what the one before it kept.

Between stages the documents lie in Parquet, so a stage that fails can start
again from its own input.
"""

from pyspark.sql import DataFrame, SparkSession

from catalogflow.llm import bpe, decontaminate, pii, quality_rules, simhash
from catalogflow.llm.queries import vocabulary
from catalogflow.session import new_work_dir
from catalogflow.tables import read_table


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out texts that are too short, repeat themselves or compress oddly."""
    return quality_rules.keep_good(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.one_of_each_group(docs)


def unseen_by_tests(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark question."""
    return decontaminate.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def impersonal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return pii.without_personal_data(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document."""
    return bpe.encode_documents(docs, vocabulary())


STAGES = [
    ("quality rules", good_text),
    ("near-duplicates", one_of_each),
    ("benchmark decontamination", unseen_by_tests),
    ("personal data", impersonal),
    ("encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table: one row per document that is left, with its token ids."""
    work = new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
