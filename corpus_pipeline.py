"""From raw documents to token ids in five steps.

Each stage takes a session, the documents that the stage before kept, and the folder of the
other tables; it returns a table that is written as Parquet before the next stage reads it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm import decontamination, secret_scan, sentence_pieces, simhash, toxicity
from cardlens.llm.queries import piece_model, scanner_for
from cardlens.plans.workspace import new_work_dir
from cardlens.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that are not toxic. Null texts count as empty; repeated rows are judged alike."""
    classifier = toxicity.train(docs, spark.read.parquet(table_path(folder, "labels")))
    return toxicity.score(docs, classifier).where("found.score < 0.5").select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and any without an id.

    Rows that repeat an id with another text are documents of their own.
    """
    keyed = docs.where("doc_id is not null").select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"), F.struct("*").alias("row"))
    groups = simhash.near_duplicate_groups(keyed.select("key", "text"), id_col="key").select(F.col("id").alias("key"), "component").distinct()
    first = keyed.select("doc_id", "key").distinct().join(groups, "key").groupBy("component").agg(F.min(F.struct("doc_id", "key")).alias("first"))
    chosen = keyed.join(first.select("first.key"), "key", "left_semi").dropDuplicates(["key"]).select("row.*")
    return chosen.unionByName(docs.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str, least_chars: int = 16) -> DataFrame:
    """Keep the documents that hold no passage of a benchmark item.

    Items under ``least_chars`` letters and digits are not looked for: a bare name or answer also stands
    in documents that never saw the benchmark. Rows are judged by their own texts, whatever their ids;
    null texts are kept.
    """
    return decontamination.without_passages(docs, spark.read.parquet(table_path(folder, "benchmark")), least_chars=least_chars)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep every document, with secrets in its text replaced by a mark. Null texts stay null."""
    found = secret_scan.find_secrets(docs, scanner_for(docs))
    changed = {"text": F.col("found.clean"), "n_chars": F.length("found.clean")}
    old = lambda c: F.col("row")[c]
    return found.select(*[F.when(F.col("found.clean").isNotNull(), changed[c]).otherwise(old(c)).alias(c) if c in changed else old(c).alias(c) for c in docs.columns])


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document; none for null and empty texts. Repeated rows each have a row."""
    encoded = sentence_pieces.encode_texts(docs.select("doc_id", "text"), piece_model())
    return encoded.select("row.doc_id", "found.ids", F.size("found.ids").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("secrets", mask_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``; what lies between them is kept in the shared work folder."""
    work = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(folder, "documents"))
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{k}")
        docs = spark.read.parquet(f"{work}/{k}")
    return docs
