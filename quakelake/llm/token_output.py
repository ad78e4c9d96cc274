"""Token-id output: documents as compressed, checksummed blocks of token ids.

A token table is a folder of Parquet files. Each row is one block: whole
documents in ascending ``doc_id`` order, their ids compressed by
``range_coder``, and a CRC-32 of the ids. Blocks are independent, so any of them
can be read alone and a lost task is simply written again. ``shard`` and
``before`` (ids of the shard before this block) give the order of the blocks.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quakelake.llm.range_coder import checksum, decode, encode
from quakelake.session import read_table, run_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
#: A block is closed by the first document that brings it to this many ids.
BLOCK_IDS = 1 << 20

_BLOCK = "shard long, before long, n_ids long, crc32 long, doc_ids array<long>, lengths array<long>, data binary"
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_LATIN_LETTERS = "[A-Za-zÀ-ÖØ-öø-ʯ]+"
_MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
# Byte-level vocabularies write bytes without a visible Latin-1 character as U+0100 and on.
_HIDDEN = [*range(33), *range(127, 161), 173]
_BYTE_CHARS = "".join(chr(256 + _HIDDEN.index(byte) if byte in _HIDDEN else byte) for byte in range(256))


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of all runs in a row: ``sizes[i]`` of them from ``starts[i]`` on."""
    ends = sizes.cumsum()
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


class PieceEncoder:
    """Encodes texts by the pieces between their spaces and remembers the pieces.

    A byte-level BPE tokenizer never joins the end of a word to the space behind it,
    so the pieces of a text can be encoded one by one, each with the space before it.
    This fails only at a space inside a run of white space; texts with one are cut elsewhere.
    ``limit`` bounds the remembered pieces. They are kept in Arrow and numpy arrays, which
    take a tenth of the memory of Python's strings.

    A special token's string in a text becomes that token, as the tokenizer does
    it, or ordinary text if ``specials_as_text``. Such strings must begin with a mark.
    """

    def __init__(self, tokenizer_path: str, limit: int = 1_000_000, specials_as_text: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.encode_special_tokens = specials_as_text
        self.specials = tuple(t.content for t in self.tokenizer.get_added_tokens_decoder().values() if not (specials_as_text and t.special))
        self.model = self.tokenizer.model
        self.merger = Tokenizer(self.model)
        vocabulary = self.tokenizer.get_vocab()
        self.after_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.after_space[[i for token, i in vocabulary.items() if token.startswith(_BYTE_CHARS[32])]] = True
        self.limit = limit
        self.forget()

    def forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.ids = np.empty(0, np.uint16)
        self.starts, self.sizes = np.empty(0, np.int64), np.empty(0, np.int64)
        self.blank_start, self.blank_end = np.empty(0, bool), np.empty(0, bool)

    def _merged(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that each start with a space and are not cut before merging, in a row,
        and how many each has. Many are merged as one string: no token has a space behind a letter."""
        if not len(words):
            return np.empty(0, np.uint16), np.empty(0, np.int64)
        strings = words.to_pylist()
        rows = [codecs.charmap_decode("".join(strings[i : i + 64]).encode(), "strict", _BYTE_CHARS)[0] for i in range(0, len(strings), 64)]
        ids = np.concatenate([np.array(e.ids, np.uint16) for e in self.merger.encode_batch_fast(rows, add_special_tokens=False)])
        return ids, np.diff(np.append(np.flatnonzero(self.after_space[ids]), len(ids)))

    def _learn(self, new: pa.Array) -> None:
        # Letters and the marks behind them are the two parts of most words;
        # merging them directly saves the tokenizer's own cutting.
        letters = pc.utf8_rtrim(new, characters=_MARKS)
        plain = pc.match_substring_regex(letters, f"^ {_LATIN_LETTERS}$")
        words, others = new.filter(plain), new.filter(pc.invert(plain)).to_pylist()
        letters = letters.filter(plain).dictionary_encode()
        marks = pc.replace_substring_regex(words, f"^ {_LATIN_LETTERS}", "").dictionary_encode()
        ids, sizes = self._merged(letters.dictionary)
        behind = [[token.id for token in self.model.tokenize(x)] for x in marks.dictionary.to_pylist()]
        parts = np.append(sizes, np.array([len(x) for x in behind], np.int64))
        both = np.column_stack([letters.indices.to_numpy(), marks.indices.to_numpy() + len(sizes)]).ravel()
        merged = np.append(ids, np.array(sum(behind, []), np.uint16))[_runs((parts.cumsum() - parts)[both], parts[both])]
        rest = [np.array(e.ids, np.uint16) for i in range(0, len(others), 1024) for e in self.tokenizer.encode_batch_fast(others[i : i + 1024], add_special_tokens=False)]
        sizes = np.append(parts[both].reshape(-1, 2).sum(axis=1), np.array([len(x) for x in rest], np.int64))
        self.known = pa.concat_arrays([self.known, words, pa.array(others, pa.large_string())])
        self.starts = np.concatenate([self.starts, len(self.ids) + sizes.cumsum() - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, merged, *rest])
        no = np.zeros(len(words), bool)
        # White space before a special token is cut like white space at the end of a text.
        start = [t == " " or t[1:2].isspace() or t.startswith(self.specials, 1) for t in others]
        self.blank_start = np.concatenate([self.blank_start, no, np.array(start, bool)])
        self.blank_end = np.concatenate([self.blank_end, no, np.array([t[-1:].isspace() for t in others], bool)])

    def _look_up(self, pieces: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """The remembered number of every piece, and how many pieces each text has."""
        counts = pc.list_value_length(pieces).to_numpy()
        flat, firsts = pieces.flatten(), counts.cumsum() - counts
        coded = flat.dictionary_encode()
        # The first piece of a text has no space before it.
        after_space = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), coded.dictionary, pa.scalar(" ", pa.large_string()))
        different = pa.concat_arrays([after_space, flat.take(pa.array(firsts))])
        numbers = pc.index_in(different, value_set=self.known)
        new = different.filter(numbers.is_null()).unique()
        if len(self.known) + len(new) > self.limit:
            self.forget()
            new = different.unique()
        if len(new):
            self._learn(new)
            numbers = pc.index_in(different, value_set=self.known)
        numbers = numbers.to_numpy()
        found = numbers[coded.indices.to_numpy()]
        found[firsts] = numbers[len(coded.dictionary) :]
        return found, counts

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` in a row, and how many each has."""
        pieces = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        found, counts = self._look_up(pieces)
        inside = np.ones(len(found), bool)
        inside[counts.cumsum() - counts] = False
        unsafe = np.flatnonzero(self.blank_end[found[:-1]] & self.blank_start[found[1:]] & inside[1:])
        if len(unsafe):
            again = np.unique(np.searchsorted(counts.cumsum(), unsafe, "right"))
            cut: list[list[str] | None] = [None] * len(texts)
            for i in again.tolist():
                cut[i] = _BETWEEN_WORDS.split(texts[i])
            found, counts = self._look_up(pc.coalesce(pa.array(cut, pieces.type), pieces))
        sizes = self.sizes[found]
        lengths = np.diff(np.append(0, sizes.cumsum())[np.append(0, counts.cumsum())])
        return self.ids[_runs(self.starts[found], sizes)], lengths


@lru_cache(maxsize=1)
def _encoder(tokenizer_path: str, specials_as_text: bool) -> PieceEncoder:
    """The encoder of a Python worker: its next tasks know the pieces of the ones before."""
    return PieceEncoder(tokenizer_path, specials_as_text=specials_as_text)


def _groups(batches: Iterable[pa.RecordBatch], chars: int = 1 << 22) -> Iterator[tuple[list[int], list[str]]]:
    doc_ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            doc_ids.append(doc_id.as_py())
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= chars or len(texts) >= 4096:
                yield doc_ids, texts
                doc_ids, texts, size = [], [], 0
    if texts:
        yield doc_ids, texts


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID, specials_as_text: bool = False) -> None:
    """Write every text of ``docs`` as token ids, in ascending ``doc_id`` order, to ``path``.

    Needs ``doc_id`` and ``text``; other columns are ignored. ``end_id`` closes
    each document. Null and empty texts are that id alone. Rows without a
    doc_id come first; rows that repeat one are all written. With
    ``specials_as_text`` no text can produce a special token.
    """

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, before = _encoder(tokenizer_path, specials_as_text), TaskContext.get().partitionId(), 0
        doc_ids, ids, lengths, size = [], [], [], 0

        def block() -> pa.RecordBatch:
            row = np.concatenate(ids)
            values = [shard, before, len(row), checksum(row), doc_ids, np.concatenate(lengths), encode(row)]
            types = [pa.int64()] * 4 + [pa.list_(pa.int64())] * 2 + [pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], ["shard", "before", "n_ids", "crc32", "doc_ids", "lengths", "data"])

        for new_ids, texts in _groups(batches):
            found, counts = encoder.encode(texts)
            doc_ids += new_ids
            ids.append(np.insert(found, counts.cumsum(), end_id))
            lengths.append(counts + 1)
            size += len(ids[-1])
            if size >= BLOCK_IDS:
                yield block()
                before += size
                doc_ids, ids, lengths, size = [], [], [], 0
        if size:
            yield block()
        pa.default_memory_pool().release_unused()  # the worker stays, and other steps need the memory

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(blocks, _BLOCK).write.parquet(path)


def read_documents(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The documents of a token table: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens``, ``ids_crc32`` and, unless ``with_ids`` is false, ``ids``.

    A block whose ids don't match its checksum raises an error.
    """

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard, before, n_ids, crc32, doc_ids, lengths, data = (column[row] for column in batch.columns)
                ids = decode(data.as_py(), n_ids.as_py())
                if checksum(ids) != crc32.as_py():
                    raise ValueError(f"damaged block: shard {shard}, ids from {before}")
                sizes = lengths.values.to_numpy()
                ends = sizes.cumsum()
                for at in range(0, len(sizes), 4096):
                    n, end = sizes[at : at + 4096], ends[at : at + 4096]
                    first = end[0] - n[0]
                    sums = [checksum(ids[e - k : e]) for e, k in zip(end, n)]
                    columns = {
                        "shard": pa.array([shard.as_py()] * len(n), pa.int64()),
                        "doc_id": doc_ids.values.slice(at, 4096),
                        "before": pa.array(before.as_py() + end - n),
                        "n_tokens": pa.array(n),
                        "ids_crc32": pa.array(sums, pa.int64()),
                    }
                    if with_ids:
                        columns["ids"] = pa.ListArray.from_arrays(pa.array(np.append(0, end - first), pa.int32()), pa.array(ids[first : end[-1]].astype(np.int32)))
                    yield pa.RecordBatch.from_pydict(columns)

    blocks = spark.read.schema(_BLOCK).parquet(path)
    # One row per shard, and shards are write tasks: this small table is summed in one task.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n")).select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    found = blocks.mapInArrow(documents, "shard long, doc_id long, before long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids)
    return found.join(shards, "shard").select("doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)


def tokenizer_file() -> str:
    """The tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all ``documents`` as a token table, read it back, and list where each lies in it."""
    path = run_dir(spark, "tokens")
    write_tokens(read_table(spark, tables_dir, "documents"), path, tokenizer_path or tokenizer_file())
    return read_documents(spark, path, with_ids=False)
