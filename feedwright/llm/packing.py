"""Pack tokenised documents into as few fixed-length sequences as possible.

The linear grouping scheme: large pieces are rounded up within groups of equal size, so few sizes
remain; their best configurations are found and repeated; the actual pieces take the places of
their group; small pieces then go where they fit best. All of this needs only the number of pieces
per length, so the plan is made from at most `capacity` counts, whatever the size of the corpus.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwright.session import checkpoint

#: Token that ends every document.
END_ID = 1
#: Groups of large lengths, and the part of a sequence from which a length is large.
GROUPS, LARGE = 256, 1 / 8
#: Room that a configuration may leave and still be kept; which limit suits depends on the lengths.
SPARE = (float("inf"), 64, 16, 4, 1, 0, -1)
#: Distinct words whose ids a worker remembers at most.
REMEMBERED = 1_200_000
#: Texts that are split into words at a time.
TEXTS = 250
#: Characters that every tokenizer served here splits from the letters before them.
TAIL = b".,;:!?|*$%&#"

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>, part int, place long"


class WordIds(dict):
    """Ids of lower-case words and of punctuation, as little-endian unsigned 32-bit values.

    For tokenizers that fold case and split text at white space and between letters and
    punctuation: there, a word has the same ids wherever it stands.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)

    @staticmethod
    def parts(word: bytes) -> tuple[bytes, bytes]:
        """The letters in lower case and the punctuation after them; other words stay whole."""
        stem = word.rstrip(TAIL)
        # A capital dotted I ends in a combining mark once lower-cased, which joins the punctuation after it.
        if stem.isalpha() or stem.decode("utf-8", "replace").lower().isalpha():
            return stem.lower(), word[len(stem) :]
        return word, b""

    def __missing__(self, word: bytes) -> bytes:
        stem, tail = self.parts(word)
        return self[stem] + (self[tail] if tail else b"")

    def learn(self, words: set[bytes]) -> None:
        new = [w for w in {p for word in words for p in self.parts(word)} if w not in self]
        found = self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in new], add_special_tokens=False)
        self.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(new, found, strict=True))

    def of(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each text."""
        if len(self) > REMEMBERED:
            self.clear()
        words = [(text or "").encode("utf-8", "replace").split() for text in texts]
        self.learn(set().union(*words).difference(self))
        return [b"".join(map(self.__getitem__, own)) for own in words]


@lru_cache(maxsize=1)
def word_ids(tokenizer_json: str) -> WordIds:
    """The worker's memory of words, kept from task to task."""
    return WordIds(tokenizer_json)


def tokenized_pieces(docs: DataFrame, tokenizer_json: str, capacity: int) -> DataFrame:
    """One row per piece of at most `capacity` ids, numbered per length within its partition."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, seen = word_ids(tokenizer_json), TaskContext.get().partitionId(), Counter()
        end = np.array([END_ID], "<u4").tobytes()
        for batch in (whole.slice(low, TEXTS) for whole in batches for low in range(0, whole.num_rows, TEXTS)):
            rows, held = [], []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), words.of(batch["text"].to_pylist()), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at : at + 4 * capacity]
                    length = len(own) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(own), part, seen[length]))
                    held.append(own)
                    seen[length] += 1
            if rows:
                doc_id, piece, start, length, crc, parts, place = (list(c) for c in zip(*rows, strict=True))
                flat = pa.Array.from_buffers(pa.int32(), sum(length), [None, pa.py_buffer(b"".join(held))])
                ids = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *length]), pa.int32()), flat)
                long, int_ = pa.int64(), pa.int32()
                columns = [pa.array(c, t) for c, t in ((doc_id, long), (piece, int_), (start, long), (length, long), (crc, long))]
                columns += [ids, pa.array(parts, int_), pa.array(place, long)]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in PIECES.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECES)


def _configuration(first: int, left: dict[int, int], room: int) -> Counter:
    """The sizes that, with one of `first`, fill `room` best; never more of a size than are left."""
    sizes = sorted(left, reverse=True)
    reach, stages = 1, []
    for size in sizes:
        count, unit = min(left[size] - (size == first), (room - first) // size), 1
        while count > 0:  # doubling units make every count up to the limit
            take = min(unit, count)
            stages.append((size, take, reach))
            reach |= (reach << size * take) & ((1 << room - first + 1) - 1)
            count, unit = count - take, unit * 2
    total, chosen = reach.bit_length() - 1, Counter({first: 1})
    for size, take, before in reversed(stages):
        if not before >> total & 1:
            chosen[size] += take
            total -= size * take
    return chosen


def _large_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Runs (sequences, lengths in each) that hold all large pieces, by grouping and substitution."""
    lengths = sorted(counts, reverse=True)
    per_group = max(1, -(-sum(counts.values()) // GROUPS))
    members: dict[int, list[list[int]]] = {}
    filled, size = per_group, 0
    for length in lengths:
        left = counts[length]
        while left:
            if filled == per_group and length not in members:
                filled, size = 0, length
                members[size] = []
            take = min(left, per_group - filled) or left
            members[size].append([length, take])
            filled, left = min(per_group, filled + take), left - take
    left = {size: sum(n for _, n in runs) for size, runs in members.items()}
    out = []
    while left:
        chosen = _configuration(max(left), left, capacity)
        times = min(left[s] // n for s, n in chosen.items())
        slots = [s for s, n in chosen.items() for _ in range(n)]
        for s, n in chosen.items():
            left[s] -= n * times
            if not left[s]:
                del left[s]
        queues = []
        for s in slots:  # the next pieces of the group, longest first
            queue, need = [], times
            while need:
                run = members[s][0]
                take = min(need, run[1])
                queue.append([run[0], take])
                run[1] -= take
                need -= take
                if not run[1]:
                    members[s].pop(0)
            queues.append(queue)
        while queues[0]:
            n = min(q[0][1] for q in queues)
            out.append((n, tuple(q[0][0] for q in queues)))
            for q in queues:
                q[0][1] -= n
                if not q[0][1]:
                    q.pop(0)
    return out


def _best_fit(runs: list[tuple[int, tuple[int, ...]]], counts: dict[int, int], capacity: int) -> dict[int, list]:
    """The runs by the room left in them, once `counts` pieces have gone where they fit best, longest first."""
    room: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
    for n, lengths in runs:
        room[capacity - sum(lengths)].append((n, lengths))
    free = sum(1 << r for r in room)  # bit r: there are sequences with room r
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            fitting = free >> length
            if fitting:
                r = length + (fitting & -fitting).bit_length() - 1
                n, held = room[r].pop()
                take = min(n, left)
                if take < n:
                    room[r].append((n - take, held))
                if not room[r]:
                    free &= ~(1 << r)
            else:
                r, held, take = capacity, (), -(-left // (capacity // length))
            room[r - length].append((take, (*held, length)))
            free |= 1 << r - length
            left -= take
    return room


def plan_sequences(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Places for `counts[length]` pieces of each length.

    Each row gives the pieces of one `length` from number `first` on: piece `first + i` lies in
    sequence `sequence + i` at `offset`. A row ends where the next row of its length begins.
    Configurations that fill a sequence badly are taken apart, and their pieces placed with the
    small ones, so there are never more sequences than by best-fit alone.
    """
    runs = _large_runs({k: n for k, n in counts.items() if k > capacity * LARGE}, capacity)

    def filled(spare: float) -> dict[int, list]:
        kept, rest = [], Counter(counts)
        for n, lengths in runs:
            if capacity - sum(lengths) <= spare:
                kept.append((n, lengths))
                rest.subtract({length: n * k for length, k in Counter(lengths).items()})
        return _best_fit(kept, +rest, capacity)

    room = min(map(filled, SPARE), key=lambda held: sum(n for own in held.values() for n, _ in own))
    rows, used, sequence = [], Counter(), 0
    for runs in room.values():
        for n, lengths in runs:
            offset = 0
            for length in lengths:
                rows.append((length, used[length], sequence, offset))
                used[length] += n
                offset += length
            sequence += n
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "offset"]).sort_values(["length", "first"])


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 4096) -> DataFrame:
    """Per piece of `docs`: doc_id, piece, start, length, ids_crc32, ids, sequence_id and offset.

    A sequence is the `ids` of its pieces in the order of `offset`; ids_crc32 is the checksum of the
    ids as little-endian 32-bit values.
    A null text is empty; every document ends with END_ID, so an empty one is a piece of length 1.
    Only documents longer than `capacity` are cut. Repeated rows are packed as often as they occur.
    Pieces of one length are interchangeable: they are numbered across partitions from per-partition
    counts, without sorting or gathering them.
    """
    pieces = checkpoint(tokenized_pieces(docs, tokenizer_json, capacity))
    per_part = pieces.groupBy("length", "part").count()
    counts = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    plan = plan_sequences(counts, capacity)
    key = plan["length"].to_numpy(np.int64) << 48 | plan["first"].to_numpy(np.int64)
    first, sequence, offset = (plan[c].to_numpy(np.int64) for c in ("first", "sequence", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        number = number.to_numpy(np.int64)
        at = np.searchsorted(key, length.to_numpy(np.int64) << 48 | number, "right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + number - first[at], "offset": offset[at]})

    numbered = pieces.join(offsets, ["length", "part"]).withColumn("at", place("length", F.col("place") + F.col("before")))
    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "ids", "at.sequence_id", "at.offset")
