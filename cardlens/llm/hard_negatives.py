"""Hard negatives: rows of another label that are close to an anchor, but not as close as its positives.

Scores are inner products. Which rows score high enough is found with an inverted index of
the anchors, after L2AP (Anastasiu and Karypis, "L2AP: Fast Cosine Similarity Search With
Prefix L-2 Norm Bounds", 2014): by the Cauchy-Schwarz bound, the last dimensions of an
anchor cannot lift a score to its threshold by themselves, so the index omits them. Partial
scores from the index are pruned by the norms of what remains, and only the rest is completed.

Thresholds start high. Where fewer rows are found than wanted, the threshold is lowered and the
rows are searched again, at last down to the lowest score that counts. So no row is missed.

Anchors are taken in blocks of bounded size, and each block is compared with all rows.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.plans.workspace import new_work_dir

#: Anchors compared with all rows at a time; they and what is known of them fit into every task.
BLOCK_ANCHORS = 2048
#: How far thresholds lie above the lowest score that counts, as shares of the way to the highest possible score.
THRESHOLDS = (0.9, 0.5, 0.25, 0.0)
#: Scores up to this are whole numbers that floating point holds exactly.
EXACT = 1 << 52
#: Partial scores held at a time.
CELLS = 1 << 21
DIMENSIONS_AT_ONCE = 16


class Index:
    """Finds the rows whose inner product with a query vector reaches that query's threshold."""

    def __init__(self, queries: np.ndarray, lowest: np.ndarray, largest_norm: float):
        size = queries.shape[1]
        self.order = np.argsort(-(queries**2).sum(axis=0), kind="stable")
        queries = queries[:, self.order]
        norms = _norms_from(queries)
        indexed = np.minimum((norms * largest_norm >= lowest[:, None]).sum(axis=1), size)
        # Queries with the most indexed dimensions come first, so that a dimension's postings are the first ones.
        self.query = np.argsort(-indexed, kind="stable")
        self.indexed, self.lowest = indexed[self.query], lowest[self.query]
        inside = np.arange(size) < self.indexed[:, None]
        self.postings = np.where(inside, queries[self.query], 0).T.copy()
        self.omitted = np.where(inside, 0, queries[self.query])
        self.omitted_norms = norms[self.query, self.indexed]

    def search(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, query and score of every pair that reaches the query's threshold."""
        rows = rows[:, self.order]
        scores = np.zeros((len(rows), len(self.query)))
        for d in range(0, rows.shape[1], DIMENSIONS_AT_ONCE):
            listed = np.count_nonzero(self.indexed > d)
            scores[:, :listed] += rows[:, d : d + DIMENSIONS_AT_ONCE] @ self.postings[d : d + DIMENSIONS_AT_ONCE, :listed]
        # The norms are rounded, hence the one added; scores are whole numbers.
        most = scores + _norms_from(rows)[:, self.indexed] * self.omitted_norms + 1
        row, query = np.nonzero(most >= self.lowest)
        score = scores[row, query]
        partial = np.flatnonzero(self.indexed[query] < rows.shape[1])
        for at in range(0, len(partial), CELLS // 64):
            part = partial[at : at + CELLS // 64]
            score[part] += np.einsum("ij,ij->i", rows[row[part]], self.omitted[query[part]])
        enough = score >= self.lowest[query]
        return row[enough], self.query[query[enough]], score[enough]


def _norms_from(vectors: np.ndarray) -> np.ndarray:
    """For every vector and dimension, the norm of what stands from there on; 0 after the last."""
    squares = np.cumsum(vectors[:, ::-1] ** 2, axis=1)[:, ::-1]
    return np.sqrt(np.pad(squares, ((0, 0), (0, 1))))


def _matrix(vectors: pa.ListArray, size: int) -> np.ndarray:
    """One vector in each row, shorter ones filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), size))
    matrix[np.arange(size) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _first(found: pd.DataFrame, most: int) -> pd.DataFrame:
    """The first rows of every window: the highest scores, and the smallest ids where scores are equal."""
    found = found.sort_values(["window", "score", "id"], ascending=[True, False, True])
    return found[found.groupby("window").cumcount() < most]


def _search(rows: DataFrame, anchors: pd.DataFrame, windows: pd.DataFrame, most: int, same_label: bool, largest_norm: float) -> DataFrame:
    """``window, rank, id, score, size``: the first rows of each window that reach its threshold, and how many these are."""
    used = windows.groupby("anchor", as_index=False)["threshold"].min()
    ids, labels = anchors["id"].to_numpy()[used["anchor"]], anchors["label"].to_numpy()[used["anchor"]]
    vectors = np.stack(anchors["vector"].to_numpy()[used["anchor"]])
    index = Index(vectors, used["threshold"].to_numpy(dtype=float), largest_norm)
    # An anchor may have several windows; the n-th ones of all anchors are filled together.
    turn = windows.groupby("anchor").cumcount()
    turns = [windows[turn == n].set_index("anchor").reindex(used["anchor"]) for n in range(turn.max() + 1)]
    turns = [(w["window"].to_numpy(), w["threshold"].to_numpy(), w["high"].to_numpy()) for w in turns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = pd.DataFrame({"window": [], "score": [], "id": []}, dtype="int64")
        step = max(1, CELLS // len(ids))
        for batch in (b.slice(at, step) for b in batches for at in range(0, b.num_rows, step)):
            row_ids, row_labels = batch["id"].to_numpy(), batch["label"].to_numpy()
            row, query, score = index.search(_matrix(batch["vector"], vectors.shape[1]))
            wanted = ((row_labels[row] == labels[query]) == same_label) & (row_ids[row] != ids[query])
            row, query, score = row[wanted], query[wanted], score[wanted]
            found = [best]
            for window, threshold, high in turns:
                inside = (score >= threshold[query]) & (score <= high[query])
                found.append(pd.DataFrame({"window": window[query[inside]], "score": score[inside], "id": row_ids[row[inside]]}, dtype="int64"))
            best = _first(pd.concat(found), most)
        yield pa.RecordBatch.from_pandas(best, preserve_index=False)

    found = rows.select("id", "label", "vector").mapInArrow(run, "window bigint, score bigint, id bigint")
    place = F.row_number().over(Window.partitionBy("window").orderBy(F.desc("score"), "id"))
    first = found.withColumn("rank", place).where(F.col("rank") <= most)
    return first.withColumn("size", F.count("*").over(Window.partitionBy("window")))


def _fill(rows: DataFrame, anchors: pd.DataFrame, windows: pd.DataFrame, most: int, same_label: bool, largest_norm: float, path: str) -> DataFrame | None:
    """The first ``most`` rows of every window, or all if fewer; thresholds fall until the windows are full."""
    spark, results = rows.sparkSession, None
    norms = np.array([np.linalg.norm(v) for v in anchors["vector"]])
    top = np.minimum(windows["high"], norms[windows["anchor"]] * largest_norm)
    for step, share in enumerate(THRESHOLDS):
        if windows.empty:
            break
        threshold = np.ceil(windows["low"] + share * np.maximum(top - windows["low"], 0))
        found = _search(rows, anchors, windows.assign(threshold=threshold), most, same_label, largest_norm)
        found.write.parquet(f"{path}/{step}")
        stored = spark.read.schema(found.schema).parquet(f"{path}/{step}")
        full = stored.where(F.lit(share == 0) | (F.col("size") == most))
        results = full if results is None else results.unionByName(full)
        still = ~windows["window"].isin([r["window"] for r in full.select("window").distinct().collect()])
        windows, top = windows[still], top[still]
    return results


def mine_hard_negatives(rows: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for every anchor and positive.

    ``rows`` has ``id``, ``label``, ``vector`` (whole numbers) and ``anchor`` (true for the rows to
    mine for). An anchor's positives are the other rows of its label with the highest scores. Its
    negatives for a positive are the rows of other labels that score highest among those with
    ``low`` to ``high`` percent of the positive's score. Of equal scores the smaller id comes first.

    Rows with a null id, label, vector or component take no part, nor do vectors longer than
    2**26, whose scores could not be exact. Missing dimensions count as zero. Repeated rows
    each count, but an anchor only once.
    """
    spark = rows.sparkSession
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    whole = rows.where("id is not null and label is not null and vector is not null").where(F.forall("vector", lambda x: x.isNotNull()))
    usable = whole.select("id", "label", "vector", "anchor", square.alias("square")).where(F.col("square") <= EXACT)
    limits = usable.agg(F.max("square").alias("square"), F.max(F.size("vector")).alias("size"), F.count_if("anchor").alias("anchors")).first()
    blocks = -(-limits["anchors"] // BLOCK_ANCHORS)
    path = new_work_dir(spark, "negatives")
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    spark.createDataFrame([], schema).write.parquet(f"{path}/result/block=-1")
    for block in range(blocks):
        chosen = usable.where("anchor").where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).dropDuplicates(["id"])
        anchors = chosen.select("id", "label", "vector").toArrow()
        anchors = pd.DataFrame(
            {"id": anchors["id"], "label": anchors["label"], "vector": list(_matrix(anchors["vector"].combine_chunks(), max(1, limits["size"])))}
        )
        norm = float(np.sqrt(limits["square"]))
        every = np.arange(len(anchors))
        # A positive that scores below zero has no negatives.
        windows = pd.DataFrame({"window": every, "anchor": every, "low": 0, "high": np.inf})
        near = _fill(usable, anchors, windows, positives, True, norm, f"{path}/{block}/positives").toPandas()
        near = near.sort_values(["window", "rank"], ignore_index=True)
        score = near["score"]
        windows = pd.DataFrame({"window": near.index, "anchor": near["window"], "low": -(-low * score // 100), "high": high * score // 100})
        found = _fill(usable, anchors, windows[windows["low"] <= windows["high"]], negatives, False, norm, f"{path}/{block}/negatives")
        if found is None:
            continue
        pairs = pd.DataFrame(
            {"window": near.index, "anchor_id": anchors["id"].to_numpy()[near["window"]], "positive_id": near["id"], "positive_score": score}
        )
        # The pairs are those of one block, so their number is bounded.
        named = found.join(F.broadcast(spark.createDataFrame(pairs)), "window")
        named.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")).write.parquet(
            f"{path}/result/block={block}"
        )
    return spark.read.schema(schema).parquet(f"{path}/result/block=*")
