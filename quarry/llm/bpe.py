"""Byte-level BPE encoding and decoding with recursive DuckDB queries.

Texts are cut into pieces by the tokenizer's split pattern. The distinct pieces
of a run of texts are encoded together: a recursive query joins each piece's
neighbouring tokens with the merge table and contracts the leftmost pair of
minimum rank, until no pair of any piece can merge. Decoding joins token
positions with the vocabulary and aggregates the bytes in order. DuckDB works
inside the tasks, on one block of pieces at a time; Spark spreads the texts.

Very long pieces are encoded in parts. A row of tokens is the encoding of its
bytes exactly if each two neighbours are the encoding of theirs, so parts can be
joined by looking at a few tokens around the cut.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from collections.abc import Iterator
from contextlib import closing
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import frugal, range_hashes, text_chunks
from quarry.sources.tables import read_table

# Pieces per query, steps per query, and pieces that a task remembers.
BLOCK_PIECES = 25_000
BLOCK_STEPS = 64
REMEMBERED = 100_000

# Texts are split in runs of about this size. Larger ones cost each task more memory.
CHUNK_BYTES = 1 << 18

# Longer pieces are encoded in parts of this many bytes, and parts are joined by
# encoding this many tokens on each side of a cut again.
PART_BYTES = 256
SEAM_TOKENS = 4

# Kinds of characters, and the code points that are white space.
SIGN, LETTER, NUMBER, SPACE = range(4)
SPACES = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# What follows the apostrophe of a contraction.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

CONTRACT = f"""
with recursive steps as (
    select piece, tokens, 0 as step, false as done from pieces
    union all
    select s.piece,
           case when best is null then tokens
                else list_concat(tokens[:(best & 4294967295) - 1], [(best >> 32)::int], tokens[(best & 4294967295) + 2:]) end,
           step + 1, best is null
    from steps s left join (
        select piece, min(rank * 4294967296 + place) as best
        from (select piece, unnest(tokens[:-2])::bigint * 4294967296 + unnest(tokens[2:]) as pair,
                     unnest(range(1, len(tokens))) as place
              from steps where not done and step < {BLOCK_STEPS}) join merges using (pair)
        group by piece) b on s.piece = b.piece
    where not done and step < {BLOCK_STEPS})
select piece, tokens, done from steps where done or step = {BLOCK_STEPS} order by piece"""

# The vocabulary holds each byte as the character with the same code.
DECODE = """
select string_agg(bytes, '' order by place) as text, list(length(bytes) order by place) as sizes
from positions join vocabulary using (token)"""


def load_ranks(path: str) -> list[bytes]:
    """Tokens by rank from a file with a Base64 token and its rank on each line."""
    with open(path, "rb") as file:
        pairs = [line.split() for line in file if line.strip()]
    ranks = {int(rank): base64.b64decode(token) for token, rank in pairs}
    return [ranks[k] for k in range(len(ranks))]


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Whether each code point is a letter, a number, white space or another sign."""
    kinds = np.array([{"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(c))[0], SIGN) for c in range(0x110000)], np.uint8)
    kinds[SPACES] = SPACE
    return kinds


def split_texts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pieces of the texts start, in bytes. A piece is an English
    contraction (CONTRACTIONS), or letters, numbers or other signs with an
    optional space before them, or white space, of which the last one before
    other characters stands alone. Bytes that are not UTF-8 are other signs."""
    text = data.tobytes().decode("utf-8", "surrogateescape").encode("utf-32-le", "surrogatepass")
    points = np.frombuffer(text, np.uint32)
    wide = (points >= 0x80).astype(np.int8) + (points >= 0x800) + (points >= 0x10000)
    wide[(points >= 0xDC80) & (points <= 0xDCFF)] = 0
    at = np.arange(len(points) + 1)
    at[1:] += np.cumsum(wide)
    kind = np.append(_kinds()[points], SIGN)
    points = np.append(points, 0)
    begins = np.zeros(len(points), bool)
    begins[np.searchsorted(at, offsets)] = True
    starts = begins.copy()
    starts[1:] |= kind[1:] != kind[:-1]
    last_space = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~begins[1:])
    starts[last_space] = True
    starts[last_space[points[last_space] == ord(" ")] + 1] = False
    quotes = np.flatnonzero((points == ord("'")) & starts)
    for ending in CONTRACTIONS:
        found = quotes
        for place, letter in enumerate(ending, 1):
            found = found[points[np.minimum(found + place, len(points) - 1)] == ord(letter)]
            found = found[~begins[found + place]]
        starts[found + 1] = False
        starts[found + 1 + len(ending)] = True
    return at[:-1][starts[:-1]]


def merge_table(tokens: list[bytes]) -> pa.Table:
    """Each pair of tokens that merges (the left one in the upper 32 bits), with
    the rank of the merged token."""
    ranks = {token: rank for rank, token in enumerate(tokens)}
    merges = [(ranks[t[:k]] << 32 | ranks[t[k:]], rank) for t, rank in ranks.items()
              for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks]
    pair, rank = np.array(merges, np.int64).reshape(-1, 2).T
    return pa.table({"pair": pair, "rank": rank})


class Codec:
    """Encodes and decodes pieces of text with one vocabulary. It holds a
    database in memory until it is closed."""

    def __init__(self, tokens: list[bytes], merges: pa.Table | None = None):
        self.tokens = tokens
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self.known: dict[bytes, tuple[bytes, bytes]] = {}
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.duck = duckdb.connect(config={"threads": 1, "memory_limit": "300MB", "temp_directory": ""})
        self._table("merges", merges or merge_table(tokens))
        self._table("vocabulary", pa.table({"token": np.arange(len(tokens), dtype=np.int32), "bytes": pa.array([t.decode("latin-1") for t in tokens])}))

    def close(self) -> None:
        self.known.clear()
        self.duck.close()

    def _table(self, name: str, rows: pa.Table) -> None:
        self.duck.register("rows", rows)
        self.duck.execute(f"create table {name} as select * from rows")
        self.duck.unregister("rows")

    def _query(self, sql: str, pieces: list[int], sizes: list[int], tokens: np.ndarray) -> pa.Table:
        offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
        rows = pa.table({"piece": pa.array(pieces, pa.int32()), "tokens": pa.ListArray.from_arrays(offsets, pa.array(tokens, pa.int32()))})
        self.duck.register("pieces", rows)
        found = self.duck.sql(sql).to_arrow_table().combine_chunks()
        self.duck.unregister("pieces")
        return found

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each piece, as little-endian 32-bit integers."""
        parts = [piece[at:at + PART_BYTES] for piece in pieces for at in range(0, max(len(piece), 1), PART_BYTES)]
        coded = self._contract(parts)
        if len(parts) == len(pieces):
            return coded
        after = iter(coded)
        rows = [[next(after) for _ in range(0, max(len(piece), 1), PART_BYTES)] for piece in pieces]
        long = [row for row in rows if len(row) > 1]
        for row in long:
            row[:] = [np.frombuffer(ids, "<i4").tolist() for ids in row]
        remembered: dict[bytes, list[int]] = {}
        while cuts := [(row, k) for row in long for k in range(0, len(row) - 1, 2)]:
            self._join([(row[k], row[k + 1]) for row, k in cuts], remembered)
            for row in long:
                row[:] = row[::2]
        for row in long:
            row[0] = np.array(row[0], "<i4").tobytes()
        return [row[0] for row in rows]

    def _join(self, sides: list[tuple[list[int], list[int]]], remembered: dict[bytes, list[int]]) -> None:
        """Append each right side to its left one. The tokens around the cut are
        encoded again, with more of the left side until its rest stays as it was,
        and then with more of the right side until the remaining tokens fit."""
        def spelled(ids: list[int]) -> bytes:
            return b"".join([self.tokens[k] for k in ids])

        def coded(texts: list[bytes]) -> list[list[int]]:
            new = list({text for text in texts if text not in remembered})
            remembered.update((text, np.frombuffer(ids, "<i4").tolist()) for text, ids in zip(new, self._contract(new), strict=True))
            return [remembered[text] for text in texts]

        open_cuts = [(left, right, 0, SEAM_TOKENS) for left, right in sides]
        while open_cuts:
            middles = coded([spelled(left[-back:] + right[at:at + SEAM_TOKENS]) for left, right, at, back in open_cuts])
            seams = []
            for (left, right, at, back), middle in zip(open_cuts, middles, strict=True):
                seams += [left[-back - 1:-back] + middle[:1], middle[-1:] + right[at + SEAM_TOKENS:at + SEAM_TOKENS + 1]]
            fits = [len(seam) < 2 or seam == again for seam, again in zip(seams, coded([spelled(seam) for seam in seams]), strict=True)]
            left_open = []
            for (left, right, at, back), middle, before, after in zip(open_cuts, middles, fits[::2], fits[1::2], strict=True):
                if not before:
                    left_open.append((left, right, at, 2 * back))
                    continue
                left[-back:] = middle
                if after:
                    left += right[at + SEAM_TOKENS:]
                else:
                    left_open.append((left, right, at + SEAM_TOKENS, SEAM_TOKENS))
            open_cuts = left_open

    def _contract(self, pieces: list[bytes]) -> list[bytes]:
        """Encode pieces as a whole. One that is a token itself needs no merge."""
        out = [b""] * len(pieces)
        left = []
        for k, piece in enumerate(pieces):
            rank = self.ranks.get(piece)
            if rank is not None:
                out[k] = rank.to_bytes(4, "little")
            elif piece:
                left.append(k)
        sizes = [len(pieces[k]) for k in left]
        tokens = self.byte_ids[np.frombuffer(b"".join([pieces[k] for k in left]), np.uint8)]
        while left:
            found = self._query(CONTRACT, left, sizes, tokens)
            lists = pa.concat_arrays(found["tokens"].chunks)
            offsets, ids = (lists.offsets.to_numpy() * 4).tolist(), lists.values.to_numpy().astype("<i4").tobytes()
            for k, start, end in zip(found["piece"].to_pylist(), offsets[:-1], offsets[1:], strict=True):
                out[k] = ids[start:end]
            left = found["piece"].to_numpy()[~found["done"].to_numpy()].tolist()
            sizes = [len(out[k]) // 4 for k in left]
            tokens = np.frombuffer(b"".join([out[k] for k in left]), "<i4")
        return out

    def decode(self, tokens: list[bytes]) -> list[bytes]:
        """Bytes that each piece's token ids stand for."""
        ids = np.frombuffer(b"".join(tokens), "<i4")
        if not len(ids):
            return [b""] * len(tokens)
        self.duck.register("positions", pa.table({"place": np.arange(len(ids)), "token": ids}))
        text, sizes = self.duck.sql(DECODE).fetchall()[0]
        self.duck.unregister("positions")
        text = text.encode("latin-1")
        ends = np.concatenate(([0], np.cumsum(sizes)))[np.cumsum([0] + [len(t) // 4 for t in tokens])].tolist()
        return [text[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]

    def look_up(self, pieces: list[bytes]) -> list[tuple[bytes, bytes]]:
        """Token ids and decoded bytes of each piece. Those of earlier calls are
        remembered, up to REMEMBERED pieces."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [p for p in pieces if p not in self.known]
        for start in range(0, len(new), BLOCK_PIECES):
            block = new[start:start + BLOCK_PIECES]
            ids = self.encode(block)
            self.known.update(zip(block, zip(ids, self.decode(ids), strict=True), strict=True))
        return [self.known[p] for p in pieces]


def _strung(parts: list[bytes], order: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """Put ``parts`` in a row in the given order, and cut the row before the
    places ``cuts`` of the order."""
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    begins = np.cumsum(sizes) - sizes
    ends = np.concatenate(([0], np.cumsum(sizes[order])))
    source = np.repeat(begins[order] - ends[:-1], sizes[order])
    source += np.arange(len(source))
    row = np.frombuffer(b"".join(parts), np.uint8)[source]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(ends[cuts]), pa.py_buffer(row)]).cast(pa.binary())


def encode_decode(docs: DataFrame, tokens: list[bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``token_ids`` (little-endian unsigned 32-bit
    integers) and ``decoded`` (the bytes that these tokens stand for). A NULL
    or empty text has no tokens."""
    vocabulary = docs.sparkSession.sparkContext.broadcast((tokens, merge_table(tokens)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Closed with the task, so that later stages find the memory free.
        with closing(Codec(*vocabulary.value)) as codec:
            yield from encode_batches(codec, batches)

    def encode_batches(codec: Codec, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(1), CHUNK_BYTES):
                starts = split_texts(data, offsets)
                ends = np.append(starts[1:], len(data))[:len(starts)]
                _, sample, order = np.unique(range_hashes(data, starts, ends), return_index=True, return_inverse=True)
                raw = data.tobytes()
                found = codec.look_up([raw[a:b] for a, b in zip(starts[sample].tolist(), ends[sample].tolist(), strict=True)])
                cuts = np.searchsorted(starts, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(offsets) - 1), _strung([ids for ids, _ in found], order, cuts),
                     _strung([text for _, text in found], order, cuts)], ["id", "token_ids", "decoded"])
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        frugal(run), "id long, token_ids binary, decoded binary").withColumnRenamed("id", id_col)


def default_ranks() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def run(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Token counts and digests of the encoded and decoded ``documents``."""
    coded = encode_decode(read_table(spark, root, "documents"), load_ranks(ranks_path or default_ranks()))
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
