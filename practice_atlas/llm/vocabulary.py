"""Piece vocabularies of SentencePiece models, read for unigram segmentation."""

from __future__ import annotations

import math
import os
from typing import NamedTuple

#: Stands for a space inside pieces.
SPACE = "▁"
#: A character that no piece covers costs this much more than the rarest piece.
UNKNOWN_PENALTY = 10.0


class Vocabulary(NamedTuple):
    """``pieces`` maps a piece to its id and log-probability; ``byte_ids`` has
    the ids of the 256 pieces for single bytes; ``size`` counts all ids."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: tuple[int, ...]
    unknown: float
    size: int


def default_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def rank_score(rank: int, size: int) -> float:
    """Log-probability of the ``rank``-th most frequent of ``size`` pieces by
    Zipf's law, to 1/64: sums of some ten thousand scores are then exact even
    in single precision, so that ties are ties in every implementation."""
    return -round(64 * math.log((rank + 3) * math.log(size))) / 64


def read_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a SentencePiece model with byte fallback.

    Models of merges (BPE) carry no probabilities, only the order in which
    pieces were merged, the most frequent first. Pieces get theirs by that rank.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    byte_ids = [i for i in range(size) if model.is_byte(i)]
    plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    pieces = {model.id_to_piece(i): (i, rank_score(rank, size)) for rank, i in enumerate(plain)}
    if len(byte_ids) != 256:
        raise ValueError(f"{path} has no pieces for single bytes")
    if crossing := [p for p in pieces if SPACE in p.lstrip(SPACE)]:
        raise ValueError(f"{path} has pieces that go on over a space: {crossing[:3]}")
    return Vocabulary(pieces, tuple(byte_ids), min(s for _, s in pieces.values()) - UNKNOWN_PENALTY, size)


def split_words(text: str) -> list[str]:
    """The text cut before its spaces, each written as ``SPACE``, with one more
    in front: no piece goes on over such a cut. An empty text has no words."""
    if not text:
        return []
    if text[0] != " " and "  " not in text:
        return [SPACE + word for word in text.split(" ")]
    words, gap = [], ""
    for word in text.split(" "):
        gap += SPACE
        if word:
            words.append(gap + word)
            gap = ""
    return words + [gap] if gap else words
