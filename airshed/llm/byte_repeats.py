"""Removal of long byte strings that occur more than once in a corpus.

Every byte covered by a ``window``-byte string that also starts anywhere else
goes.  Suffix order finds such strings, but a full order of all suffixes costs a
pass over the corpus for each byte of depth, so it is made only where matches
can begin or end:

1. Each window picks as its anchor the ``ANCHOR`` bytes in it with the smallest
   hash.  Consecutive windows with one anchor form a *stretch*.  Equal windows
   have equal anchors, so windows of two stretches match only if those do, and
   then at the same distance from the anchor.
2. Blocks ask which anchors and whole stretches others hold.  That settles text
   that is unique and text that is copied with its surroundings.
3. What is left are stretches with a shared anchor and different surroundings.
   The parts that hold one anchor begin as the blocks' lists laid end to end.
   This interleave is refined column by column, by a stable sort on the next
   byte (a positional Burrows-Wheeler transform).  Neighbours in that order have
   the longest common strings that end at the column, so two passes over them
   give the repeated intervals without comparing pairs or sorting suffixes anew.
4. An anchor with more than ``crowd`` different surroundings would fill a task.
   Its windows are compared by their hashes instead, dealt out over all tasks.

Strings are judged on the texts as given and never cross documents.  Null texts
count as empty; texts shorter than a window stay whole; rows with null or
repeated ids are separate documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import blocks as B
from airshed.llm.hashing import BYTE_VALUES, PrefixHash, sliding_minimum, text_bytes

SLICE_BYTES = 1 << 19
WHOLE, TELL, CROWDED = 1, 2, 4
"""Answers on a stretch: others hold all of it; it is to be compared; it is compared by window hashes."""


class Stretches:
    """Runs of windows with one anchor: first window, end of windows, anchor place, hashes of anchor and stretch."""

    def __init__(self, column: pa.Array, window: int, with_windows: bool = False):
        self.bytes, self.offsets = text_bytes(column)
        anchor, low = window // 2, np.uint64(0xFFFFFFFF)
        found, self.window_hash = [[np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)] * 2], None
        if with_windows:
            self.window_hash = np.zeros(len(self.bytes), dtype=np.uint64)
        row = 0
        while row < len(column):
            start = self.offsets[row]
            row = max(row + 1, int(np.searchsorted(self.offsets, start + SLICE_BYTES, "right")) - 1)
            size = int(self.offsets[row] - start)
            if size < window:
                continue
            prefix = PrefixHash(BYTE_VALUES[self.bytes[start : start + size]])
            hashes = prefix.windows(anchor)
            least = sliding_minimum(hashes & ~low | np.arange(len(hashes), dtype=np.uint64), window - anchor + 1)
            if with_windows:
                self.window_hash[start : start + size - window + 1] = prefix.windows(window)
            inside = self.offsets[np.searchsorted(self.offsets, start, "right") - 1 : row + 1] - start
            whole = B.covered(np.zeros(0, np.int64), 1, len(least))
            for a, b in zip(inside[:-1].tolist(), inside[1:].tolist()):
                whole[a : max(a, b - window + 1)] = True
            at = (least & low).astype(np.int64)
            change = np.concatenate([[True], (at[1:] != at[:-1]) | (whole[1:] != whole[:-1])])
            change[inside[1:-1][inside[1:-1] < len(change)]] = True
            first = np.flatnonzero(change)
            end = np.append(first[1:], len(at))
            first, end = first[whole[first]], end[whole[first]]
            found.append([first + start, end + start, at[first] + start, hashes[at[first]], prefix.stretches(first, end - 1 + window)])
        self.first, self.end, self.at, self.anchor, self.whole = (np.concatenate(x) for x in zip(*found))

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """One stretch of each (anchor, content) in that order, the place of every stretch among them, and how often each occurs."""
        order = np.lexsort((self.whole, self.anchor))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (self.anchor[order][1:] != self.anchor[order][:-1]) | (self.whole[order][1:] != self.whole[order][:-1])
        number = np.cumsum(new) - 1
        inverse = np.empty(len(order), dtype=np.int64)
        inverse[order] = number
        return order[new], inverse, np.bincount(number, minlength=int(new.sum()))


def _sort_out(anchor: np.ndarray, whole: np.ndarray, *, block: np.ndarray, crowd: int) -> np.ndarray:
    """Answer on each distinct stretch of each block; the first block that holds a stretch tells it for all."""
    order = np.lexsort((block, whole, anchor))
    a, w = anchor[order], whole[order]
    new_anchor = np.append(True, a[1:] != a[:-1])
    new_whole = new_anchor | np.append(True, w[1:] != w[:-1])
    kinds = np.bincount(np.cumsum(new_anchor) - 1, weights=new_whole)[np.cumsum(new_anchor) - 1]
    copies = np.bincount(np.cumsum(new_whole) - 1)[np.cumsum(new_whole) - 1]
    code = WHOLE * (copies > 1) + TELL * (new_whole & (kinds > 1)) + CROWDED * (kinds > crowd)
    out = np.empty(len(order), dtype=np.uint8)
    out[order] = code
    return out


def shared_windows(group: np.ndarray, columns: np.ndarray, present: np.ndarray, window: int) -> np.ndarray:
    """Whether the window that begins at each column of a row also stands there in another row of its group.

    ``columns`` is a matrix of bytes, aligned within a group; ``present`` says
    which of them belong to the row.  Rows of a group stand together.
    """
    rows, width = columns.shape
    out = np.zeros((rows, max(0, width - window + 1)), dtype=bool)
    order = np.arange(rows)
    since = np.zeros(rows + 1, dtype=np.int32)  # first column from which a row equals the one before it, up to here
    since[np.flatnonzero(np.append(True, group[1:] != group[:-1]))] = since[-1] = width + 1
    for c in range(width):
        key = group[order] * 257 + np.where(present[order, c], columns[order, c] + 1, 0)
        move = np.argsort(key, kind="stable")
        # The match with the new neighbour began where the last of the rows between them diverged.
        table, reach = [since[:rows]], 1
        while reach * 2 <= rows:
            table.append(np.maximum(table[-1][: len(table[-1]) - reach], table[-1][reach:]))
            reach *= 2
        a, b = move[:-1] + 1, move[1:] + 1
        same = (key[move[1:]] == key[move[:-1]]) & (key[move[1:]] % 257 > 0)
        fresh = np.full(rows + 1, width + 1, dtype=np.int32)
        fresh[1:rows] = c + 1
        pairs = np.flatnonzero(same)
        level = np.frexp((b - a)[pairs])[1] - 1
        for k in np.unique(level):
            p = pairs[level == k]
            fresh[p + 1] = np.maximum(table[k][a[p]], table[k][b[p] - (1 << k)])
        order, since = order[move], fresh
        if c >= window - 1:
            begin = c - window + 1
            out[order, begin] = (since[:rows] <= begin) | (since[1:] <= begin)
    return out


def _compare(table: pa.Table, window: int, parts: int) -> pa.Table:
    """Answer one part: below ``parts`` it holds stretches by anchor, else hashes of windows."""
    table = table.sort_by("block")
    read = lambda name, kind: [np.frombuffer(x.as_buffer(), kind) for x in table.column(name)]
    keys = read("keys", np.uint64)
    sizes = np.array([len(x) for x in keys])
    rows = np.repeat(np.arange(len(sizes)), sizes)
    if table.column("part")[0].as_py() >= parts:
        answer = B.held_elsewhere(np.concatenate(keys), rows)
        answers = [x.astype(np.uint8).tobytes() for x in np.split(answer, np.cumsum(sizes)[:-1])]
    else:
        anchors, before, length = np.concatenate(keys), np.concatenate(read("before", np.int64)), np.concatenate(read("length", np.int64))
        text, begin = np.concatenate(read("texts", np.uint8)), np.concatenate([[0], np.cumsum(length)])
        order = np.argsort(anchors, kind="stable")
        group = np.cumsum(np.append(False, anchors[order][1:] != anchors[order][:-1]))
        shared = [np.zeros(0, dtype=np.uint8)] * len(order)
        heads = np.searchsorted(group, np.arange(group[-1] + 1))
        for some in np.split(np.arange(len(order)), heads[np.flatnonzero(np.diff(heads // 4096)) + 1]):  # whole groups, a few MB at a time
            mine = order[some]
            left = before[mine].max()
            place = np.arange(left + (length - before)[mine].max()) - left + before[mine][:, None]
            present = (place >= 0) & (place < length[mine][:, None])
            columns = text[np.where(present, begin[mine][:, None] + place, 0)].astype(np.int64)
            hits = shared_windows(group[some], columns, present, window)
            for i, row in enumerate(mine.tolist()):
                shift = left - before[row]
                shared[row] = hits[i, shift : shift + length[row] - window + 1].astype(np.uint8)
        ends = np.cumsum(sizes)
        answers = [np.packbits(np.concatenate(shared[e - n : e])).tobytes() for e, n in zip(ends, sizes)]
    return pa.table({"block": table.column("block"), "part": table.column("part"), "answer": pa.array(answers, pa.binary())})


def _begins(found: Stretches, marked: np.ndarray) -> np.ndarray:
    """Where a run of ``marked`` bytes begins within its text."""
    begins = marked & ~np.append(False, marked[:-1])[: len(marked)]
    heads = found.offsets[:-1][np.diff(found.offsets) > 0]
    begins[heads] = marked[heads]
    return begins


def _long_spans(found: Stretches, gone: np.ndarray, least_words: int) -> np.ndarray:
    """The bytes of ``gone`` in spans of ``least_words`` whole words, without the white space before them."""
    solid = ~((found.bytes == 32) | ((found.bytes >= 9) & (found.bytes <= 13)))
    heads = _begins(found, solid)
    words = np.flatnonzero(heads)
    gone = gone & _from(words, ~np.logical_or.reduceat(solid & ~gone, words), len(gone)) if len(words) else np.zeros_like(gone)
    spans = np.flatnonzero(_begins(found, gone))
    return gone & _from(spans, np.add.reduceat(heads & gone, spans, dtype=np.int32) >= least_words, len(gone)) if len(spans) else gone


def _from(places: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """A mask of ``size`` bytes with each value from its place to the next one, and False before the first."""
    return np.repeat(np.append(False, values), np.diff(places, prepend=0, append=size))


def _whole_characters(data: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """``gone`` and the other bytes of its UTF-8 characters, which have four at most."""
    gone, inner = gone.copy(), data[1:] & 0xC0 == 0x80
    for _ in range(3):
        gone[:-1] |= gone[1:] & inner
    for _ in range(3):
        gone[1:] |= gone[:-1] & inner
    return gone


def remove_repeated_bytes(documents: DataFrame, text: str = "text", window: int = 400, crowd: int = 20_000, whole_characters: bool = False, least_words: int = 0) -> DataFrame:
    """``documents`` with four more columns: kept (the remaining bytes), n_bytes, n_removed and n_spans.

    A removed span may begin or end within a character, so ``kept`` is binary.
    With ``whole_characters`` the rest of such a character goes too, and ``kept``
    is valid UTF-8.  With ``least_words`` only spans of that many words go, and words
    are not cut.
    """
    names = documents.columns
    plain = documents.toDF(*(f"c{i}" for i in range(len(names))))
    column = names.index(text)
    stored = B.pack(plain, f"c{column}")
    parts = B.part_count(stored)

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows, _ in B.each_block(batches):
            found = Stretches(rows.column(column), window)
            one = found.distinct()[0]
            yield B.deal(block, found.anchor[one], parts, whole=found.whole[one])

    def open_cases(found: Stretches, codes: np.ndarray, one: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct stretches to compare by their bytes, and hashes of windows to compare."""
        told = one[(codes & TELL > 0) & (codes & CROWDED == 0)]
        crowded = one[(codes & TELL > 0) & (codes & CROWDED > 0)]
        spans = [found.window_hash[a:b] for a, b in zip(found.first[crowded].tolist(), found.end[crowded].tolist())]
        return told, np.concatenate([np.zeros(0, np.uint64), *spans])

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows, answers in B.each_block(batches):
            found = Stretches(rows.column(column), window, with_windows=True)
            told, hashes = open_cases(found, B.joined(answers["stretches"]), found.distinct()[0])
            first, end = found.first[told], found.end[told] - 1 + window
            ends = np.searchsorted(B.part_of(found.anchor[told], parts), np.arange(parts + 1))
            for p in np.flatnonzero(np.diff(ends)).tolist():
                some = slice(ends[p], ends[p + 1])
                texts = b"".join(found.bytes[a:b].tobytes() for a, b in zip(first[some].tolist(), end[some].tolist()))
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": pa.array([p], pa.int32()),
                        "block": [block],
                        "keys": [found.anchor[told][some].tobytes()],
                        "before": [(found.at[told] - first)[some].tobytes()],
                        "length": [(end - first)[some].tobytes()],
                        "texts": [texts],
                    }
                )
            asked = B.deal(block, np.unique(hashes), parts)
            none = pa.nulls(asked.num_rows, pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pc.add(asked.column(0), pa.scalar(parts, pa.int32())), *asked.columns[1:], none, none, none],
                ["part", "block", "keys", "before", "length", "texts"],
            )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows, answers in B.each_block(batches):
            found = Stretches(rows.column(column), window, with_windows=True)
            one, inverse, count = found.distinct()
            codes = B.joined(answers["stretches"])
            repeated = np.zeros(len(found.bytes) + 1, dtype=np.int32)
            whole = ((codes & WHOLE > 0) | (count > 1))[inverse]
            np.add.at(repeated, found.first[whole], 1)
            np.add.at(repeated, found.end[whole], -1)
            repeated = np.cumsum(repeated, out=repeated) > 0
            told, hashes = open_cases(found, codes, one)
            ends = np.searchsorted(B.part_of(found.anchor[told], parts), np.arange(parts + 1))
            for p in np.flatnonzero(np.diff(ends)).tolist():
                hits, at = np.unpackbits(np.frombuffer(answers["windows"][p], np.uint8)), 0
                for a, b in zip(found.first[told[ends[p] : ends[p + 1]]].tolist(), found.end[told[ends[p] : ends[p + 1]]].tolist()):
                    repeated[a:b] |= hits[at : at + b - a] > 0
                    at += b - a
            if len(hashes):
                keys, times = np.unique(hashes, return_counts=True)
                keys = keys[(times > 1) | (B.joined({p: x for p, x in answers["windows"].items() if p >= parts}) > 0)]
                for i in one[(codes & TELL > 0) & (codes & CROWDED > 0)].tolist():
                    repeated[found.first[i] : found.end[i]] |= np.isin(found.window_hash[found.first[i] : found.end[i]], keys)
            found.window_hash = None  # as large as all that follows
            size = len(found.bytes)
            gone = B.covered(np.flatnonzero(repeated[:size]), window, size)
            if whole_characters:
                gone = _whole_characters(found.bytes, gone)
            if least_words:
                gone = _long_spans(found, gone, least_words)
            before = lambda marked: np.searchsorted(np.flatnonzero(marked), found.offsets)
            kept, total, spans = found.bytes[~gone], before(gone), before(_begins(found, gone))
            places = pa.py_buffer((found.offsets - total).astype(np.int64))
            kept = pa.Array.from_buffers(pa.large_binary(), rows.num_rows, [None, places, pa.py_buffer(kept)]).cast(pa.binary())
            numbers = [pa.array(np.diff(x), pa.int64()) for x in (found.offsets, total, spans)]
            yield pa.RecordBatch.from_arrays([*rows.columns, kept, *numbers], [*rows.schema.names, "kept", "n_bytes", "n_removed", "n_spans"])

    sort_out = lambda anchor, whole, block: _sort_out(anchor, whole, block=block, crowd=crowd)
    asked = stored.mapInArrow(stretches, "part int, block long, keys binary, whole binary")
    known = stored.join(B.ask(asked, sort_out).withColumnRenamed("answers", "stretches"), "block", "left")
    told = known.mapInArrow(tell, "part int, block long, keys binary, before binary, length binary, texts binary")
    compared = told.groupBy("part").applyInArrow(lambda table: _compare(table, window, parts), "block long, part int, answer binary")
    both = known.join(B.by_block(compared).withColumnRenamed("answers", "windows"), "block", "left")
    added = {"kept": "binary", "n_bytes": "long", "n_removed": "long", "n_spans": "long"}
    return both.mapInArrow(remove, B.with_fields(plain, **added)).toDF(*names, *added)


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes, how many lie in repeated 400-byte strings, in how many spans, and a digest of the rest."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_bytes(documents).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
