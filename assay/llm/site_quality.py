"""Document quality from a text classifier and the sites that documents come from."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assay.llm.hashed_words import Splitter
from assay.llm.texts import map_texts, text_bytes
from assay.session import fresh_dir

# Labelled documents that the classifier is fitted to, at most.
TRAINING_DOCUMENTS = 20_000
WORD_BINS = 256
STATISTICS = 8
# Documents whose posterior chance of good quality is lower are not kept.
MIN_CHANCE = 0.5


def features_of(texts: list[bytes], split: Splitter) -> np.ndarray:
    """One row per text: hashed word frequencies, then statistics of its letters and words."""
    words = split.words(texts)
    counts = np.diff(words.bounds)
    owner = np.repeat(np.arange(len(texts)), counts)
    bins = (words.hashes >> np.uint64(56)).astype(np.int64) % WORD_BINS
    table = np.bincount(owner * WORD_BINS + bins, minlength=len(texts) * WORD_BINS).reshape(len(texts), WORD_BINS)
    some = np.maximum(counts, 1)
    pairs = words.hashes[:-1] * np.uint64(31) + words.hashes[1:]
    distinct = [np.bincount((np.unique((owner[:len(h)].astype(np.uint64) << np.uint64(40)) | (h >> np.uint64(24)))
                             >> np.uint64(40)).astype(np.int64), minlength=len(texts)) for h in (words.hashes, pairs)]
    letters = np.bincount(owner, words.ends - words.starts, len(texts))
    size = np.array([max(1, len(t)) for t in texts])
    count = lambda keep: np.array([len(t) - len(t.translate(None, keep)) for t in texts]) / size
    statistics = [np.log1p(counts), letters / some, letters / size, distinct[0] / some, distinct[1] / some,
                  count(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), count(b"0123456789"), count(b"#*$%&|<>!")]
    return np.column_stack([np.sqrt(table / some[:, None]), *statistics]).astype(np.float32)


def fit(x: np.ndarray, good: np.ndarray, penalty: float = 3.0, steps: int = 12) -> tuple[np.ndarray, float]:
    """Logistic regression by Newton's method: weights and intercept over raw features.

    Without examples of both kinds, weights are 0 and the chance is that of the labels
    (half without any).
    """
    share = (good.sum() + 0.5) / (len(good) + 1)
    if len(set(good.tolist())) < 2:
        return np.zeros(WORD_BINS + STATISTICS), float(np.log(share / (1 - share)))
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    z = np.column_stack([(x - centre) / scale, np.ones(len(x))])
    theta = np.zeros(z.shape[1])
    ridge = np.append(np.full(x.shape[1], penalty), 1e-6)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ theta, -30, 30)))
        slope = z.T @ (good - p) - ridge * theta
        theta += np.linalg.solve((z * (p * (1 - p) + 1e-6)[:, None]).T @ z + np.diag(ridge), slope)
    return theta[:-1] / scale, float(theta[-1] - (theta[:-1] * centre / scale).sum())


def train(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str) -> tuple[np.ndarray, float]:
    """Fit the classifier to at most ``TRAINING_DOCUMENTS`` labelled documents.

    They are chosen by a hash of their key, so the choice is the same in every run.
    """
    known = labels.where(F.col(f"`{label}`").isNotNull() & F.col(f"`{key}`").isNotNull()).groupBy(
        F.col(f"`{key}`").alias("labelled")).agg(F.max(F.col(f"`{label}`").cast("double")).alias("good"))
    sample = known.orderBy(F.xxhash64("labelled"), "labelled").limit(TRAINING_DOCUMENTS)
    picked = docs.select(F.col(f"`{key}`").alias("labelled"), F.col(f"`{text}`").alias("text")).join(
        F.broadcast(sample), "labelled")  # at most TRAINING_DOCUMENTS keys

    def prepare():
        split = Splitter()
        return lambda texts: [pa.array([row.tobytes() for row in features_of(text_bytes(texts), split)], pa.binary())]

    rows = (map_texts(picked, "text", ["labelled", "good"], T.StructType([T.StructField("x", T.BinaryType())]), prepare)
            .dropDuplicates(["labelled"]).orderBy("labelled").toPandas())
    x = np.frombuffer(b"".join(rows.x), np.float32).reshape(len(rows), WORD_BINS + STATISTICS).astype(float)
    return fit(x, rows.good.to_numpy(float))


def shrunk(groups: DataFrame, rate: str, prior: str) -> DataFrame:
    """Add column ``rate``: each group's mean chance, drawn towards its ``prior``.

    ``groups`` has n, total and squares of its documents' chances. The pull is as strong
    as the documents' variance within groups, over the variance between groups, both
    estimated from all groups: a group with few documents stays near its prior.
    """
    mean = F.col("total") / F.col("n")
    found = groups.agg(
        F.sum("n").alias("n"), F.count("*").alias("groups"), F.sum(F.col("n") * F.col("n") * 1.0).alias("n2"),
        F.sum(F.col("squares") - F.col("total") * mean).alias("within"),
        F.sum(F.col("n") * (mean - F.col(prior)) ** 2).alias("between")).first()
    noise = max(found.within or 0.0, 1e-9) / max(1, (found.n or 0) - found.groups)
    spread = ((found.between or 0.0) - found.groups * noise) / max(1, found.n or 0)
    pull = min(noise / max(spread, 1e-9), 1e9)
    return groups.withColumn(rate, (F.col("total") + pull * F.col(prior)) / (F.col("n") + pull))


def site_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", host: str = "source",
                 path: str = "lang", text: str = "text", label: str = "quality") -> DataFrame:
    """The chance that each document is of good quality, given its text and its site.

    A classifier fitted to labelled documents gives each text's evidence. The mean
    chance of a host is drawn towards that of all documents, and the mean of a path
    (a section of the host) towards its host's, the more the fewer documents there are.
    A document's log-odds are its own evidence plus what its path has over the average.

    NULL texts count as empty; NULL hosts and paths are sites of their own; repeated
    rows count as often as they come; without labels every text has the same evidence.

    Returns ``key``, text_chance, host_rate, path_rate, chance and kept.
    """
    weights, start = train(docs, labels, key, text, label)

    def prepare():
        split = Splitter()
        return lambda texts: [1 / (1 + np.exp(-np.clip(features_of(text_bytes(texts), split) @ weights + start, -12, 12)))]

    folder = fresh_dir(docs.sparkSession, "site-quality")
    picked = docs.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{host}`").cast("string"), F.lit("")).alias("host"),
                         F.coalesce(F.col(f"`{path}`").cast("string"), F.lit("")).alias("path"), F.col(f"`{text}`").alias("text"))
    map_texts(picked, "text", ["key", "host", "path"], T.StructType([T.StructField("p", T.DoubleType())]),
              prepare).write.parquet(folder)
    scored = docs.sparkSession.read.parquet(folder)
    paths = scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("p").alias("total"),
                                               F.sum(F.col("p") * F.col("p")).alias("squares"))
    hosts = paths.groupBy("host").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")])
    whole = paths.agg((F.sum("total") / F.sum("n")).alias("mean")).first().mean or 0.5
    hosts = shrunk(hosts.withColumn("overall", F.lit(whole)), "host_rate", "overall").select("host", "host_rate")
    sites = shrunk(paths.join(hosts, "host"), "path_rate", "host_rate").select("host", "path", "host_rate", "path_rate")
    odds = lambda c: F.log(c / (1 - c))
    logit = odds(F.col("p")) + odds(F.col("path_rate")) - odds(F.lit(whole))
    return (scored.join(sites, ["host", "path"]).withColumn("chance", 1 / (1 + F.exp(-logit)))
            .select(F.col("key").alias(key), F.col("p").alias("text_chance"), "host_rate", "path_rate", "chance",
                    (F.col("chance") >= MIN_CHANCE).alias("kept")))
