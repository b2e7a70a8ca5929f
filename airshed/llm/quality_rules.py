"""Quality rules for training texts, with a classifier behind them.

Two fixed rules reject texts that are short or mostly repetition.  The others are
judged by logistic regressions, one for each label, on hashed n-grams: runs of one
or two words without case and punctuation, and runs of four characters as they
stand.  A feature's value is the root of its share in the text, so every text has
length one whatever its size.

The regressions learn from a sample of at most SAMPLE_TEXTS labelled texts, chosen by
a hash of their key.  Three quarters of it fit the weights; the last quarter turns
scores into probabilities (Platt scaling).  A label of which the sample lacks one
class or both takes no part in the verdict.

Null and empty texts have no words and fail.  A text with repeated or null keys is
judged by itself in each row.  New columns replace those of the same name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.blocks import covered, with_fields
from airshed.llm.hashing import BYTE_VALUES, PrefixHash, mix, slices, text_bytes
from airshed.llm.word_repeats import Words

SAMPLE_TEXTS = 4_000
SLOT_BITS, CHARACTERS = 18, 4
STEPS, PENALTY = 80, 1e-5
SLICE_BYTES = 2 << 20
FEWEST_WORDS, MOST_REPEATED = 50, 50
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
PLAIN = np.array([x if x > 127 or chr(x).isalnum() else 32 for x in range(256)], dtype=np.uint8)
PLAIN[65:91] += 32
"""Bytes without case and punctuation."""
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _by_row(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values))[ends])


def measures(column: pa.Array) -> dict[str, np.ndarray]:
    """Counts that the fixed rules and reports use, for each text."""
    words, (raw, offsets) = Words(column), text_bytes(column)
    row = np.repeat(np.arange(len(column)), np.diff(words.row))
    characters = np.append(0, np.cumsum(raw & 0xC0 != 0x80))
    breaks = np.flatnonzero(raw == 10)
    after = np.searchsorted(breaks, words.start)
    first = np.flatnonzero(np.append(True, (after[1:] != after[:-1]) | (row[1:] != row[:-1]))[: len(row)])  # of each line with a word
    edges = np.concatenate([[-1], breaks, [len(raw)]])
    begin, end = np.maximum(edges[after[first]] + 1, offsets[row[first]]), np.minimum(edges[after[first] + 1], offsets[row[first] + 1])
    lines = PrefixHash(BYTE_VALUES[raw]).stretches(begin, end) ^ mix(row[first].astype(np.uint64))
    distinct = np.unique(lines, return_index=True)[1]
    triples, whole = words.windows(3)
    at = np.flatnonzero(whole)
    _, place, times = np.unique(triples[at] ^ mix(row[at].astype(np.uint64)), return_inverse=True, return_counts=True)
    return {
        "n_words": np.diff(words.row),
        "word_chars": _by_row(characters[words.end] - characters[words.start], words.row),
        "n_symbols": _by_row(SYMBOLS[raw], offsets),
        "n_dup_lines": np.bincount(row[first], minlength=len(column)) - np.bincount(row[first[distinct]], minlength=len(column)),
        "n_repeat_words": _by_row(covered(at[times[place] > 1], 3, len(words.hash)), words.row),
    }


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams of each text: row, slot and value."""
    raw, offsets = text_bytes(column)
    words = Words(pa.Array.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(PLAIN[raw])]))
    row = np.repeat(np.arange(len(column)), np.diff(words.row))
    pairs, whole = words.windows(2)
    letters = np.frombuffer(raw.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32).astype(np.uint64)
    ends = np.append(0, np.cumsum(raw & 0xC0 != 0x80))[offsets]
    owner, runs = np.repeat(np.arange(len(column)), np.diff(ends)), max(0, len(letters) - CHARACTERS + 1)
    hashed = np.zeros(runs, dtype=np.uint64)
    for i in range(CHARACTERS):
        hashed = (hashed + letters[i : i + runs]) * np.uint64(0x9E3779B97F4A7C15)
    inside = owner[:runs] == owner[len(owner) - runs :]
    rows = np.concatenate([row, row[: len(pairs)][whole], owner[:runs][inside]])
    hashes = np.concatenate([words.hash, pairs[whole] + np.uint64(1), hashed[inside]])
    keys, times = np.unique((rows << SLOT_BITS) | (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64), return_counts=True)
    rows = keys >> SLOT_BITS
    return rows, keys & (1 << SLOT_BITS) - 1, np.sqrt(times / np.bincount(rows, times, len(column))[rows])


def _fit(row: np.ndarray, slot: np.ndarray, value: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression on unit rows, by accelerated gradient descent; the last one is the bias."""
    slot, value = np.append(slot, np.full(len(truth), 1 << SLOT_BITS)), np.append(value, np.ones(len(truth)))
    row = np.append(row, np.arange(len(truth)))
    weights = ahead = np.zeros((1 << SLOT_BITS) + 1)
    for step in range(STEPS):
        chance = 1 / (1 + np.exp(-np.bincount(row, ahead[slot] * value, len(truth))))
        slope = np.bincount(slot, (chance - truth)[row] * value, len(weights)) / len(truth) + PENALTY * ahead
        last, weights = weights, ahead - 2 * slope
        ahead = weights + step / (step + 3) * (weights - last)
    return weights


def _calibrate(score: np.ndarray, truth: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn scores into log-odds, by Newton's method on slightly softened labels."""
    wanted = np.where(truth > 0, (truth.sum() + 1) / (truth.sum() + 2), 1 / ((1 - truth).sum() + 2))
    known, at = np.stack([score, np.ones(len(score))]), np.array([1.0, 0.0])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(at @ known, -30, 30)))
        bend = (known * (chance * (1 - chance) + 1e-6)) @ known.T + 1e-6 * np.eye(2)
        at = at - np.clip(np.linalg.solve(bend, known @ (chance - wanted)), -5, 5)
    return float(at[0]), float(at[1])


def learn(documents: DataFrame, labels: DataFrame, targets: tuple[str, ...] = ("quality", "toxic"), key: str = "doc_id", text: str = "text") -> dict[str, np.ndarray]:
    """For each usable label (0 or 1), its calibrated weights by slot and the bias; fitted by a task each."""
    sample = labels.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("id")).agg(*(F.max(x).cast("double").alias(f"t{i}") for i, x in enumerate(targets)))
    sample = sample.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_TEXTS)
    texts = documents.select(F.col(key).alias("id"), F.col(text).alias("text")).join(F.broadcast(sample), "id")
    texts = texts.groupBy("id", *sample.columns[1:]).agg(F.min("text").alias("text")).where(F.length("text") > 0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                row, slot, value = features(part.column("text"))
                ends = pa.array(np.searchsorted(row, np.arange(part.num_rows + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(x, kind)) for x, kind in ((slot, pa.int32()), (value, pa.float32()))]
                for i in range(len(targets)):
                    known = part.column(f"t{i}")
                    yield pa.RecordBatch.from_arrays([pa.array([i] * part.num_rows, pa.int32()), part.column("id").cast(pa.string()), known, *lists], ["target", "id", "truth", "slot", "value"])

    def fit(table: pa.Table) -> pa.Table:
        table = table.filter(pc.is_valid(table.column("truth"))).sort_by("id").combine_chunks()
        truth = (table.column("truth").to_numpy() > 0).astype(np.float64)
        sizes = pc.list_value_length(table.column("slot")).to_numpy()
        row, slot, value = np.repeat(np.arange(len(truth)), sizes), *(pc.list_flatten(table.column(x)).to_numpy() for x in ("slot", "value"))
        held = np.arange(len(truth)) % 4 == 3
        found = []
        if all(len(set(truth[x])) == 2 for x in (held, ~held)):
            seen = ~held[row]
            weights = _fit((np.cumsum(~held) - 1)[row[seen]], slot[seen], value[seen], truth[~held])
            score = np.bincount(row, weights[slot] * value, len(truth)) + weights[-1]
            slope, shift = _calibrate(score[held], truth[held])
            weights[-1] += shift / slope
            found = [(weights * slope).astype(np.float32).tobytes()]
        return pa.table({"target": table.column("target")[: len(found)], "weights": pa.array(found, pa.binary())})

    counted = texts.mapInArrow(count, "target int, id string, truth double, slot array<int>, value array<float>")
    return {targets[x.target]: np.frombuffer(x.weights, np.float32) for x in counted.groupBy("target").applyInArrow(fit, "target int, weights binary").collect()}


def judge(documents: DataFrame, model: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """``documents`` with the counts of MEASURES, base_failed, and for each label of ``model`` its probability, p_<label>."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    added = {x: "long" for x in MEASURES} | {"base_failed": "boolean"} | {f"p_{x}": "double" for x in model}
    documents = documents.drop(*added)
    plain = documents.toDF(*(f"c{i}" for i in range(len(documents.columns))))
    column = f"c{documents.columns.index(text)}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column, SLICE_BYTES):
                found = measures(part.column(column))
                failed = (found["n_words"] < FEWEST_WORDS) | (100 * found["n_repeat_words"] > MOST_REPEATED * found["n_words"])
                chances = []
                if shared.value:
                    row, slot, value = features(part.column(column))
                    scores = (np.bincount(row, x[slot] * value, part.num_rows) + x[-1] for x in shared.value.values())
                    chances = [pa.array(1 / (1 + np.exp(-np.clip(x, -50, 50)))) for x in scores]
                yield pa.RecordBatch.from_arrays([*part.columns, *(pa.array(found[x], pa.int64()) for x in MEASURES), pa.array(failed), *chances], [*part.schema.names, *added])

    return plain.mapInArrow(run, with_fields(plain, **added)).toDF(*documents.columns, *added)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document: kept if it passes the rules, is likely good and unlikely toxic."""
    documents, labels = (spark.read.parquet(f"{data_dir}/{x}.parquet") for x in ("documents", "labels"))
    model = learn(documents, labels)
    judged = judge(documents.select("doc_id", "text"), model).drop("text")
    kept = ~F.col("base_failed")
    if "quality" in model:
        kept &= F.col("p_quality") >= 0.5
    if "toxic" in model:
        kept &= F.col("p_toxic") < 0.5
    return judged.withColumn("kept", kept)
