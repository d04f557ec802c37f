"""Write documents as token ids in Arrow files, and read them back.

A token file is an Arrow IPC file. Each row is a sequence of equal length: a
fixed-size list ``ids`` and a fixed-size list ``mask`` that is false on the
padding behind the last document. All batches but the last have the same number
of rows, so the place of any token follows from its number, and a mapped file
is read without a copy. Documents follow each other in order of their id, each
closed by an end id, and run on over sequences. Beside each token file, a
second Arrow file says where its documents start.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from arenaflow.llm.shared_files import new_file, new_shared_dir, open_folder
from arenaflow.llm.words import slices
from arenaflow.session import materialize, shuffle_partitions

LENGTH = 2048
#: Sequences in a record batch.
BATCH = 64
#: A task starts a new file after this many tokens.
FILE_TOKENS = 1 << 28
END = 0
#: White space in Unicode.
_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word with the space before it, or a run of white space but for the space that goes with the next word.
_PIECE = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: Pieces of a text split at its spaces, lines starting with their line feed, that need the pattern above instead.
_ODD = re.compile(f"\n?+(?:[{_SPACE}]|$)")
#: Marks that always end a token of letters.
_MARKS = "!#$%&*+,-./:;=?@|)]}"
#: Byte-level vocabularies write printable Latin-1 bytes as themselves and the n-th other byte as character 256 + n.
_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTES = {b: b if b in _PRINTED else 256 + sum(x not in _PRINTED for x in range(b)) for b in range(256)}
_GAP = chr(_BYTES[32])
#: About 200 MB.
_REMEMBERED = 1_000_000
#: What a Python worker keeps of these between tasks.
_KEPT = 250_000


class PieceEncoder:
    """Encodes texts piece by piece, each distinct piece once.

    Byte-level tokenizers never join a word to the space behind it, so the ids
    of a text are those of its pieces in a row.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.kind = np.dtype(np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        self.letter = "H" if self.kind.itemsize == 2 else "I"
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.ids: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.kind).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word(self, word: str) -> bytes:
        """The ids of a space and letters, which are one unit to the tokenizer's model."""
        written = _GAP + (word if word.isascii() else word.encode().decode("latin-1").translate(_BYTES))
        return array(self.letter, [token.id for token in self.tokenizer.model.tokenize(written)]).tobytes()

    def _learn(self, pieces: set[str]) -> None:
        """Encode new pieces: each word once, and the marks behind it apart, which are tokens of their own."""
        if len(self.ids) + 2 * len(pieces) > _REMEMBERED:
            self.forget(_REMEMBERED // 2)
        words = {piece: word if (word := piece.rstrip(_MARKS))[-1:].isalpha() else piece for piece in pieces}
        new = list(set(words.values()).difference(self.ids))
        letters = [word for word in new if word.isalpha()]
        self.ids.update(zip(letters, map(self._word, letters)))
        new = [word for word in new if word not in self.ids]
        self.ids.update(zip(new, self._ids([word if word[0] == "\n" else f" {word}" for word in new])))
        for piece, word in words.items():
            if piece != word:
                marks = piece[len(word):]
                if marks not in self.marks:
                    if len(self.marks) > _REMEMBERED // 10:
                        self.marks.clear()
                    self.marks[marks] = self._ids([marks])[0]
                self.ids[piece] = self.ids[word] + self.marks[marks]

    def forget(self, kept: int) -> None:
        """Keep the first ``kept`` pieces; frequent ones come first."""
        if len(self.ids) > kept:
            self.ids = dict(itertools.islice(self.ids.items(), kept))

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian numbers of ``kind``.

        A text that holds one of the tokenizer's added tokens is encoded whole, since these cut it in ways of their own.
        """
        if any(token in text for token in self.added):
            return self._ids([text])[0]
        first, *rest = text.replace("\n", " \n").split(" ")
        new = set(rest).difference(self.ids)
        if _ODD.match(first) or any(map(_ODD.match, new)):
            return b"".join(self._ids(_PIECE.findall(text)))
        if new:
            self._learn(set(rest) if len(self.ids) + 2 * len(new) > _REMEMBERED else new)
        return self._ids([first])[0] + b"".join(map(self.ids.__getitem__, rest))


@functools.cache
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder for all tasks of a Python worker."""
    return PieceEncoder(path)


class _TokenFile:
    """One token file and its list of documents, while they are written."""

    def __init__(self, folder: str, kind: np.dtype, length: int, doc_kind: pa.DataType):
        self.kind, self.length, self.doc_kind = kind, length, doc_kind
        self.address, system, path = new_file(folder, ".arrow")
        self.schema = pa.schema({
            "ids": pa.list_(pa.from_numpy_dtype(kind), length), "mask": pa.list_(pa.bool_(), length)
        })
        self.sink, self.docs_sink = system.open_output_stream(path), system.open_output_stream(f"{path}.docs")
        self.writer = pa.ipc.new_file(self.sink, self.schema)
        self.docs_schema = pa.schema({"doc_id": doc_kind, "start": pa.int64(), "n_tokens": pa.int64()})
        self.docs_writer = pa.ipc.new_file(self.docs_sink, self.docs_schema)
        self.waiting, self.size, self.documents = bytearray(), 0, 0

    def add(self, doc_ids: pa.Array, texts: list[bytes]) -> None:
        counts = np.array([len(t) // self.kind.itemsize for t in texts], np.int64)
        starts = self.size + np.cumsum(counts) - counts
        self.docs_writer.write_batch(pa.record_batch([doc_ids, pa.array(starts), pa.array(counts)], schema=self.docs_schema))
        self.waiting += b"".join(texts)
        self.size += int(counts.sum())
        self.documents += len(texts)
        block = BATCH * self.length * self.kind.itemsize
        full = len(self.waiting) // block * block
        for at in range(0, full, block):
            self._write(np.frombuffer(bytes(self.waiting[at:at + block]), self.kind), BATCH * self.length)
        del self.waiting[:full]

    def _write(self, ids: np.ndarray, real: int) -> None:
        mask = np.arange(len(ids)) < real
        self.writer.write_batch(pa.record_batch([
            pa.FixedSizeListArray.from_arrays(pa.array(ids), self.length), pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length)
        ], schema=self.schema))

    def close(self) -> None:
        rest = np.frombuffer(bytes(self.waiting), self.kind)
        if len(rest):
            self._write(np.pad(rest, (0, -len(rest) % self.length)), len(rest))
        for stream in (self.writer, self.sink, self.docs_writer, self.docs_sink):
            stream.close()


_FILES = "task int, number int, address string, n_docs bigint, n_tokens bigint"


def write_token_files(docs: DataFrame, tokenizer: str, folder: str | None = None, length: int = LENGTH, end: int = END) -> DataFrame:
    """Encode ``docs`` (``doc_id, text``) and return the files: ``address, start, n_docs, n_tokens``.

    ``start`` counts the tokens of all files before. Documents are in ascending
    order of ``doc_id``, NULL first, equal ids in order of their texts. NULL and
    empty texts have the end id alone. An empty table gives no file.
    ``tokenizer`` is the path of a byte-level tokenizer's file, which executors
    can read too. Files go to a new folder on shared storage unless ``folder``
    names one.
    """
    folder = folder or new_shared_dir(docs.sparkSession, "tokens")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, number = None, 0
        done = lambda: pa.record_batch({
            "task": pa.array([TaskContext.get().partitionId()], pa.int32()), "number": pa.array([number], pa.int32()),
            "address": [out.address], "n_docs": pa.array([out.documents], pa.int64()), "n_tokens": pa.array([out.size], pa.int64()),
        })
        for part in slices(batches):
            encoder = piece_encoder(tokenizer)
            close = np.array([end], encoder.kind).tobytes()
            out = out or _TokenFile(folder, encoder.kind, length, part.column("doc_id").type)
            out.add(part.column("doc_id"), [encoder.encode(t or "") + close for t in part.column("text").to_pylist()])
            if out.size >= FILE_TOKENS:
                out.close()
                yield done()
                out, number = None, number + 1
        if out:
            out.close()
            encoder.forget(_KEPT)
            yield done()

    line = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = materialize(line.mapInArrow(write, _FILES))
    before = Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("address", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"), "n_docs", "n_tokens")


def read_token_files(files: DataFrame, doc_kind: str = "bigint") -> DataFrame:
    """The documents in ``files``: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the tokens of all documents before; ``ids_crc32`` is the
    checksum of the document's ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for address, start in zip(batch.column("address").to_pylist(), batch.column("start").to_pylist()):
                system, path = open_folder(address)
                with system.open_input_file(path) as source, system.open_input_file(f"{path}.docs") as docs_source:
                    tokens, docs = pa.ipc.open_file(source), pa.ipc.open_file(docs_source)
                    size = BATCH * tokens.schema.field("ids").type.list_size
                    held, number = None, -1
                    for i in range(docs.num_record_batches):
                        part, sums = docs.get_batch(i), []
                        for at, n in zip(part.column("start").to_pylist(), part.column("n_tokens").to_pylist()):
                            crc, stop = 0, at + n
                            while at < stop:
                                if at // size != number:
                                    number = at // size
                                    held = tokens.get_batch(number).column("ids").flatten().to_numpy()
                                upto = min(stop, (number + 1) * size)
                                crc = zlib.crc32(held[at - number * size:upto - number * size].astype("<u4"), crc)
                                at = upto
                            sums.append(crc)
                        yield pa.record_batch({
                            "doc_id": part.column("doc_id"), "start": pa.array(np.asarray(part.column("start")) + start),
                            "n_tokens": part.column("n_tokens"), "ids_crc32": pa.array(sums, pa.int64()),
                        })

    # One row stands for a whole file, so partitions must not be merged by size.
    return files.select("address", "start").repartition(shuffle_partitions(files.sparkSession), "address").mapInArrow(
        read, f"doc_id {doc_kind}, start bigint, n_tokens bigint, ids_crc32 bigint"
    )


def tokenize_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write ``docs`` as token files and return what they hold, one row per document."""
    return read_token_files(write_token_files(docs, tokenizer), dict(docs.dtypes)["doc_id"])


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's token ids lie in the written corpus, and their checksum."""
    return tokenize_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), default_tokenizer())


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
