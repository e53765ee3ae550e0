"""Count the pieces of a text's best segmentation without building it.

Aho-Corasick finds every vocabulary piece that ends at each character; dynamic
programming carries the best score and the number of pieces that it takes.
Equal scores fall as in SentencePiece's unigram model: the longest last piece
wins, so the counts are the tokenizer's own.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from practice_atlas.llm.common import documents, map_batches, text_slices
from practice_atlas.llm.vocabulary import SPACE, Vocabulary, default_path, read_vocabulary, split_words

#: Words whose counts a task remembers; longer words are counted each time.
_REMEMBERED, _LONGEST = 400_000, 40


class PieceCounter(dict):
    """Maps a word (without its leading ``SPACE``) to its number of pieces."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self._unknown = vocabulary.unknown
        self._matches = ahocorasick.Automaton()
        for piece, (_, score) in vocabulary.pieces.items():
            self._matches.add_word(piece, (len(piece), score))
        self._matches.make_automaton()

    def __missing__(self, word: str) -> int:
        count = self.count(SPACE + word)
        if len(word) <= _LONGEST:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[word] = count
        return count

    def count(self, text: str) -> int:
        """Pieces of ``text``, in which spaces are written as ``SPACE``."""
        best, counts = [0.0], [0]
        score, count, single = -float("inf"), 0, False

        def settle() -> None:
            # A character without a piece of its own can stand as its bytes.
            nonlocal score, count, single
            at = len(best)
            if not single and best[-1] + self._unknown > score:
                score, count = best[-1] + self._unknown, counts[-1] + len(text[at - 1].encode("utf-8", "replace"))
            best.append(score)
            counts.append(count)
            score, single = -float("inf"), False

        for last, (length, value) in self._matches.iter(text):  # longest first at each end
            while len(best) <= last:
                settle()
            begin = last + 1 - length
            if best[begin] + value > score:
                score, count = best[begin] + value, counts[begin] + 1
            single = single or length == 1
        while len(best) <= len(text):
            settle()
        return counts[-1]

    def count_text(self, text: str | None) -> int:
        if not text:
            return 0
        if text[0] != " " and "  " not in text:
            return sum(map(self.__getitem__, text.split(" ")))
        return sum(self[word[1:]] for word in split_words(text))


def count_pieces(rows: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """``rows`` with ``n_pieces`` in place of the text; null has none."""
    others = [f for f in rows.schema.fields if f.name != text]
    shared = rows.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(Vocabulary(*shared.value))
        for batch in text_slices(batches, text):
            counts = [counter.count_text(t) for t in batch.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(f.name) for f in others], pa.array(counts, pa.int64())], [*[f.name for f in others], "n_pieces"]
            )

    return map_batches(rows, run, "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in others) + "n_pieces long")


def document_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Characters and pieces of every document, by the vocabulary in the folder
    that ``TOKENIZER_DIR`` names."""
    docs = documents(spark, folder).select("doc_id", F.coalesce(F.char_length("text"), F.lit(0)).alias("n_chars"), "text")
    return count_pieces(docs, read_vocabulary(default_path()))
