"""Pack tokenised documents into as few fixed-length training sequences as possible.

The pieces are dealt to groups, and each group is packed by best-fit decreasing.
A lower bound from dual feasible functions certifies groups that no packing
could improve. The others exchange the pieces of their unfilled sequences and
are packed again, for as long as that saves sequences. No group grows with the corpus.
"""

from __future__ import annotations

import os
from collections.abc import Collection
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstats.llm.tables import stored

# A million words take about 130 MB. Texts of 25 MB may have 700,000 different words.
CACHED_WORDS = 1_000_000
GROUP_PIECES = 50_000
ROUNDED_PARTS = 12
# Go on exchanging pieces while a round saves at least one sequence in so many.
WORTHWHILE = 1_000
SPECIAL = b"<|"
STOPS = b",.;:!?"


@cache
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@cache
def _known_words(path: str) -> dict[bytes, bytes]:
    return {}


@cache
def _ends_word(path: str) -> np.ndarray:
    """For each token id, whether the token ends a word; all false if the tokenizer does not mark ends."""
    tokenizer = _tokenizer(path)
    vocabulary, suffix = tokenizer.get_vocab(), getattr(tokenizer.model, "end_of_word_suffix", None)
    ends = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
    if suffix:
        ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
    return ends


def _encoded(words: Collection[bytes], path: str) -> dict[bytes, bytes]:
    """The token ids of each word.

    Words of letters alone are encoded together as one text, which takes half the
    time, and told apart by the tokens that end a word. If there are more or
    fewer such tokens than words, some letter counts as a word of its own or is
    unknown, and every word is encoded by itself.
    """
    tokenizer, coded = _tokenizer(path), {}
    letters = [w for w in words if w.isalpha() or w.decode().isalpha()]
    if letters:
        joined = tokenizer.encode_batch_fast([b" ".join(letters).decode()], add_special_tokens=False)[0]
        ids = np.array(joined.ids, "<u4")
        ends = 4 * (np.flatnonzero(_ends_word(path)[ids]) + 1)
        if len(ends) == len(letters):
            data, ends = ids.tobytes(), ends.tolist()
            coded = {w: data[a:b] for w, a, b in zip(letters, [0, *ends[:-1]], ends, strict=True)}
    others = [w for w in words if w not in coded]
    if others:
        alone = tokenizer.encode_batch_fast([w.decode() for w in others], add_special_tokens=False)
        coded.update((w, np.array(c.ids, "<u4").tobytes()) for w, c in zip(others, alone, strict=True))
    return coded


def token_ids(text: str, path: str) -> np.ndarray:
    """The token ids of a text, by a tokenizer that drops white space and lower-cases.

    Such a tokenizer treats every word alike wherever it stands, so each word is
    encoded once and remembered. Texts that may name special tokens are encoded whole.
    """
    data = text.encode()
    if SPECIAL in data:
        return np.array(_tokenizer(path).encode(text, add_special_tokens=False).ids, "<u4")
    words, known = data.lower().split(), _known_words(path)
    if len(known) > CACHED_WORDS:
        known.clear()
    new = set(words).difference(known)
    if new:
        # Punctuation after an ASCII letter or digit is a token of its own.
        ended = {w: stem for w in new if (stem := w.rstrip(STOPS)) != w and stem[-1:].isalnum()}
        parts = new.difference(ended).union(ended.values(), (w[len(stem):] for w, stem in ended.items())).difference(known)
        known.update(_encoded(parts, path))
        known.update((w, known[stem] + known[w[len(stem):]]) for w, stem in ended.items())
    return np.frombuffer(b"".join(map(known.__getitem__, words)), "<u4")


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise documents, end each with ``end_id`` and cut those longer than ``length``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (binary,
    little-endian unsigned 32-bit numbers). A null text counts as empty and has
    one token, the end.
    """
    def run(batches):
        for batch in batches:
            rows = []
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(token_ids(value.as_py() or "", tokenizer), np.uint32(end_id)).astype("<u4")
                rows += [(doc_id, i, a, min(length, len(ids) - a), ids[a:a + length].tobytes())
                         for i, a in enumerate(range(0, len(ids), length))]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)],
                                             ["doc_id", "piece", "start", "length", "ids"])
        _known_words(tokenizer).clear()  # Spark uses the same process for later tasks of other kinds

    rows = docs.select(docs[key].cast("long").alias("doc_id"), docs[text].cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins needed, from dual feasible functions: no bin holds more than one capacity of any.

    For each cut c up to half the capacity, pieces over capacity - c count as
    full and pieces under c as nothing. Those between count by length, or
    rounded down to multiples of 1/k after being taken (k + 1) / k times (exact
    multiples of 1/(k + 1) by length). So two pieces of just over a third fill a bin.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    pieces, cut, size = np.cumsum(count), np.arange(capacity // 2 + 1), np.arange(capacity + 1)
    full = pieces[capacity] - pieces[capacity - cut]
    bound = 0
    for k in range(ROUNDED_PARTS + 1):
        parts = max(k, 1)
        value = size if k == 0 else np.where((k + 1) * size % capacity == 0, k * size, (k + 1) * size // capacity * capacity)
        total = np.cumsum(count * value)
        middle = total[capacity - cut] - np.where(cut > 0, total[cut - 1], 0)
        bound = max(bound, int((full + -(-middle // (parts * capacity))).max()))
    return bound


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: each piece's bin and offset, and the room left per bin."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    room: list[int] = []
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fitting = rooms >> n
        if fitting:
            r = n + (fitting & -fitting).bit_length() - 1
            b = open_bins[r].pop()
            if not open_bins[r]:
                rooms ^= 1 << r
        else:
            r, b = capacity, len(room)
            room.append(capacity)
        bins[i], offsets[i], room[b] = b, capacity - r, r - n
        if r > n:
            open_bins[r - n].append(b)
            rooms |= 1 << (r - n)
    return bins, offsets, np.array(room, np.int64)


def _group_packer(columns: list[str], capacity: int, attempt: int):
    """Packs one group; a piece is settled if its sequence is full or no packing can save one.

    The emptiest sequence is marked and not settled, so that the groups' leftovers meet.
    """
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"], kind="stable")
        lengths = rows["length"].to_numpy()
        bins, offsets, room = best_fit(lengths, capacity)
        certified = len(room) <= fewest_bins(lengths, capacity)
        emptiest = (bins == room.argmax()) & (room[bins] > 0)
        return rows[columns].assign(sequence_id=(attempt << 56) + (int(key[0]) << 28) + bins, offset=offsets,
                                    settled=(room[bins] == 0) | (certified & ~emptiest), emptiest=emptiest)

    return run


def packed(pieces: DataFrame, capacity: int = 2048, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place every piece: adds ``sequence_id`` and ``offset`` to the columns of ``pieces``.

    ``pieces`` has ``doc_id``, ``piece`` and ``length``, from 1 to ``capacity``.
    Sequences are filled from offset 0 without gaps. Ties and repeated rows are
    packed like any others, null ids too; an empty table gives an empty result.
    Groups have about ``group_pieces`` pieces in every round. Once a round saves
    too little, only each group's emptiest sequence is packed again.
    """
    columns = pieces.columns
    schema = (f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in pieces.schema)}, "
              "sequence_id long, offset long, settled boolean, emptiest boolean")
    done, used, left, attempt = None, None, pieces.count(), 0
    while True:
        groups = 1 + left // group_pieces
        dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", F.lit(attempt)), F.lit(groups)))
        placed = stored(dealt.groupBy("group").applyInPandas(_group_packer(columns, capacity, attempt), schema), "packed")
        now = placed.where("offset = 0").count()
        stalled = used is not None and (used - now) * WORTHWHILE < used
        again = F.lit(False) if groups == 1 else F.col("emptiest") if stalled else ~F.col("settled")
        settled = placed.where(~again).drop("settled", "emptiest")
        done = settled if done is None else done.unionAll(settled)
        if groups == 1:
            return done
        open_pieces = placed.where(again)
        left, used = open_pieces.agg(F.count("*"), F.count_if(F.col("offset") == 0)).first()
        if not left:
            return done
        pieces, used, attempt = open_pieces.select(columns), None if stalled else used, attempt + 1


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, **columns) -> DataFrame:
    """Tokenise and pack documents; returns where each piece goes and its ids' checksum.

    Columns: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``.
    """
    pieces = token_pieces(docs, tokenizer, length, **columns)
    return packed(stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces"), length)


def sequences(docs: DataFrame, tokenizer: str, length: int = 2048, **columns) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and ``ids``, an array of at most ``length`` tokens."""
    pieces = stored(token_pieces(docs, tokenizer, length, **columns), "pieces")
    unpacked = F.arrow_udf(lambda ids: pa.array([np.frombuffer(i, "<u4").astype(np.int32) for i in ids.to_pylist()], pa.list_(pa.int32())), "array<int>")
    return (packed(pieces, length).withColumn("tokens", unpacked("ids")).groupBy("sequence_id")
            .agg(F.array_sort(F.collect_list(F.struct("offset", "tokens"))).alias("parts"))
            .select("sequence_id", F.flatten(F.transform("parts", lambda p: p["tokens"])).alias("ids")))
