"""The corpus operators applied to the tables of a folder.

Every function takes a session and the folder that holds ``documents``, ``pages``,
``labels`` and ``benchmark`` as Parquet tables, and works on all rows and whole texts.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm import (
    decontamination,
    hard_negatives,
    language_id,
    minhash,
    personal_data,
    phrase_prints,
    secret_scan,
    sentence_pieces,
    simhash,
    toxicity,
    url_filter,
    web_archive,
)
from cardlens.llm.word_runs import collapse_runs
from cardlens.llm.texts import passages
from cardlens.sources.tables import table_path

URL_RULES = [
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]
PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _remainder(key: str, divisor: int) -> Column:
    """CRC-32 of a key as text, modulo ``divisor``; it divides rows into ones to learn from and ones to test with."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % divisor, F.lit(0))


def _span_text(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _tagger(docs: DataFrame) -> personal_data.Tagger:
    return personal_data.train_tagger(personal_data.labelled_windows(passages(docs), 3000))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the pattern matches, and all spans."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, _tagger(docs))
    count = lambda kind: F.size(F.filter("found.base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    digest = F.sha2(_span_text("found.base"), 256).alias("base_sha256")
    return found.select("row.doc_id", *map(count, personal_data.KINDS), digest, _span_text("found.spans").alias("spans"))


def scanner_for(docs: DataFrame) -> secret_scan.Scanner:
    """A secret scanner that knows the ordinary text of these documents.

    All that it takes from them are counts over every word of every text; its training findings are made up.
    """
    parts = secret_scan.word_parts(secret_scan.word_counts(docs))
    findings = secret_scan.made_up_findings([secret_scan.invented_text(parts)])
    return secret_scan.fit_scanner(secret_scan.statistics_of_parts(parts), findings)


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per secret: where it stands, its score and a digest in place of the secret itself."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, scanner_for(docs)).select("row.doc_id", "row.text", F.explode("found.secrets").alias("s"))
    value = F.col("text").substr(F.col("s.start") + 1, F.col("s.end") - F.col("s.start"))
    return found.select("doc_id", "s.*", F.sha2(value, 256).alias("secret_sha256"))


def piece_model(folder: str | None = None) -> bytes:
    """The model file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        return file.read()


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number of pieces of every document, and digests of the ids and of the text decoded from them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return sentence_pieces.check_round_trip(docs, piece_model()).select("row.doc_id", "found.*")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its record reads after a round trip through compressed web archives."""
    records = web_archive.archive_round_trip(_table(spark, folder, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def phrase_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Phrase fingerprints of every document and of an edited copy, with their likeness."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return phrase_prints.edited_text_likeness(_table(spark, folder, "documents").select("doc_id", "text"), buckets)


def url_verdicts(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Allow or block for every page, by the rules above and the redirects and canonical links between URLs."""
    every = links.select("source", "target").unionByName(url_filter.declared_links(pages))
    return url_filter.judge(pages, URL_RULES, every).withColumnRenamed("id", "page_id")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the labels is held out for testing."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(_remainder("doc_id", 5) != 0)
    scored = toxicity.score(docs, toxicity.train(docs, labels)).select("row.doc_id", "found.score")
    return scored.select("doc_id", (_remainder("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out for testing."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    samples = language_id.learn(docs.where(_remainder("doc_id", 4) != 2))
    found = language_id.identify(docs.select("doc_id", "text"), samples)
    return found.select("row.doc_id", (_remainder("row.doc_id", 4) == 2).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score", "found.sure")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per benchmark passage in a document: the item, where the passage stands and its most edits in a segment."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    results = decontamination.find_passages(docs, _table(spark, folder, "benchmark"))
    found = [r.select("row.doc_id", F.explode("found.passages").alias("p")).select("doc_id", "p.*") for r in results]
    every = found[0]
    for other in found[1:]:
        every = every.unionByName(other)
    return every


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and the near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents").select("doc_id", "text"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def word_runs(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the longest of them, and digests of all runs and of the text without their repeats."""
    found = collapse_runs(docs.select("doc_id", "text")).select("row.doc_id", "found.runs", F.sha2("found.text", 256).alias("collapsed_sha256"))
    # The least struct is the longest run, then the first, then that of the smallest period.
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length = -F.col("top.less")
    return found.withColumn("top", longest).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        F.col("top.start").alias("start"),
        length.alias("length"),
        F.col("top.period").alias("period"),
        F.floor(1000 * length / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        "collapsed_sha256",
    )


def negatives_of_anchors(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth embedding, with components as whole numbers of 1/256."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    rows = embeddings.where(finite).select(F.col("vec_id").alias("id"), "label", vector.alias("vector"), (F.col("vec_id") % 100 == 0).alias("anchor"))
    return hard_negatives.mine_hard_negatives(rows)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document's set of word pairs, its group of documents with similar sets, and whether it is the one to keep."""
    groups = minhash.near_duplicate_sets(_table(spark, folder, "documents").select("doc_id", "text"))
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))
