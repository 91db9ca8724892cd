"""BPE encoding and decoding of a corpus, with its frequent words compiled into a transducer.

One pass counts all words. The most frequent are encoded once and compiled into a lexicon file,
which Spark distributes to every executor (including those added later) for tasks to memory-map.
Other words fall back to exact BPE merges, so the lexicon never affects the result. Document text
is never shuffled.
"""

import posixpath
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, floor, length, log2

from tickscale.folders import Folder
from tickscale.llm.byte_bpe import SHORT_WORD_BYTES, ByteBpe
from tickscale.llm.documents import (
    Batches,
    Columns,
    doc_id,
    map_partitions,
    map_texts,
    slice_batches,
    sanitized_text,
)
from tickscale.llm.transducer import Transducer, compile_transducer
from tickscale.scratch import materialize, new_scratch_path

# Each distinct word is encoded once per slice, so larger slices than the default are faster.
ENCODING_SLICE_BYTES = 2**22

_DECODING_BATCH_SIZE = 256


def count_words(docs: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Return each pretokenized `word` and its `count` across the corpus."""
    pretokenizer = bpe.pretokenizer

    def count_partition(batches: Batches) -> Iterable[Columns]:
        for batch in slice_batches(batches, size=ENCODING_SLICE_BYTES):
            yield pc.value_counts(pretokenizer.split(batch["text"])[0]).flatten()

    partial_counts = map_partitions(
        docs.select(sanitized_text()), count_partition, "word binary, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _get_top_words(counts: DataFrame, words: int) -> pa.Array:
    """Return the most frequent words, using a histogram of counts to prune before sorting."""
    count_bin = floor(log2("count") * 8)
    min_bin, num_candidates = 0, 0
    for min_bin, bin_size in sorted(
        counts.groupBy(count_bin).count().collect(), reverse=True
    ):
        if (num_candidates := num_candidates + bin_size) >= words:
            break
    ranked = (
        counts.where(count_bin >= min_bin).orderBy(desc("count"), "word").limit(words)
    )
    return ranked.toArrow()["word"].combine_chunks()


@dataclass
class CorpusTokenizer:
    """A BPE tokenizer backed by a lexicon file distributed through `SparkFiles`.

    Null or empty text produces no token ids. Null document ids and duplicate rows are passed
    through. Other columns are ignored, and empty input produces an empty lexicon and no rows.
    """

    bpe: ByteBpe
    lexicon_file: str

    @classmethod
    def compile(
        cls, docs: DataFrame, bpe: ByteBpe, words: int = 2**16
    ) -> "CorpusTokenizer":
        """Build a tokenizer with a lexicon of the most frequent `words`, breaking ties bytewise."""
        spark = docs.sparkSession
        counts = count_words(docs, bpe).where(length("word") <= SHORT_WORD_BYTES)
        top_words = _get_top_words(materialize(counts.where("count > 1")), words)
        ids_by_word = dict(
            zip(top_words.to_pylist(), bpe.encode_words(top_words).to_pylist())
        )
        file = Folder(spark, new_scratch_path(spark, "lexicon"))
        file.write_bytes(compile_transducer(ids_by_word))
        file.remove_at_exit()
        spark.sparkContext.addFile(file.uri)
        return cls(bpe, posixpath.basename(file.path))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode each document, returning `doc_id` and its token `ids`."""
        return self._map(docs, lambda texts: [self._ids(texts)], "ids array<int>")

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode `ids`, returning `doc_id` and `text`. Null and unknown ids produce no text."""
        bpe = self.bpe

        def decode_partition(batches: Batches) -> Iterable[Columns]:
            for batch in batches:
                for offset in range(0, len(batch), _DECODING_BATCH_SIZE):
                    chunk = batch.slice(offset, _DECODING_BATCH_SIZE)
                    yield [chunk["doc_id"], bpe.decode(chunk["ids"])]

        return map_partitions(
            encoded.select(doc_id(), "ids"),
            decode_partition,
            "doc_id long, text string",
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode in one pass, returning `doc_id`, `ids` and the `decoded` text."""

        def encode_and_decode(texts: pa.Array) -> Columns:
            ids = self._ids(texts)
            return [ids, self.bpe.decode(ids)]

        return self._map(docs, encode_and_decode, "ids array<int>, decoded string")

    @cached_property
    def _lexicon(self) -> Transducer:
        return Transducer(SparkFiles.get(self.lexicon_file))

    def _ids(self, texts: pa.Array) -> pa.Array:
        return self.bpe.encode(texts, self._lexicon)

    @staticmethod
    def _map(docs: DataFrame, func, schema: str) -> DataFrame:
        return map_texts(docs, func, schema, slice_bytes=ENCODING_SLICE_BYTES)
