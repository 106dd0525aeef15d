"""The pieces of a SentencePiece model file, read as a unigram vocabulary.

Each piece has a score, and a text's segmentation is the sequence of pieces
with the highest sum, whatever algorithm the file was made for.  A space is
written as a mark at the start of a piece, so no piece reaches across the start
of a word: words can be segmented one by one, and recurring ones once.
"""

from __future__ import annotations

import re

import ahocorasick
import sentencepiece

SPACE = "▁"
#: How far a character without a piece scores below the worst piece.
UNKNOWN_PENALTY = 10.0
RUNS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+$")


class Pieces:
    """Vocabulary lookups; ``model`` holds the bytes of the model file."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        sp = self.processor
        self.text = [sp.id_to_piece(i) for i in range(sp.get_piece_size())]
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(self.text) if sp.is_byte(i)}
        self.unknown_id = sp.unk_id()
        self.automaton = ahocorasick.Automaton()
        scores = []
        #: Neighbouring characters inside some piece.
        self.joined: set[tuple[str, str]] = set()
        for i, piece in enumerate(self.text):
            if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)):
                if SPACE in piece.lstrip(SPACE) or "\n" in piece[:-1] or "\n" in piece[1:]:
                    raise ValueError(f"piece {piece!r} reaches across words or lines")
                self.automaton.add_word(piece, (len(piece), sp.get_score(i), i))
                self.joined.update(zip(piece, piece[1:], strict=False))
                scores.append(sp.get_score(i))
        self.automaton.make_automaton()
        self.unknown_score = min(scores) - UNKNOWN_PENALTY

    def split(self, text: str) -> list[str]:
        """The words of a normalized text, each without the space mark before it."""
        marked = self.processor.normalize(text)
        words = marked.split(SPACE)
        if words[0] == "" and "" not in words[1:]:
            return words[1:]
        if words[0]:
            raise ValueError("the model must put a space before a text")
        return [run[1:] for run in RUNS.findall(marked)]

    def parts(self, marked: str) -> list[str]:
        """The stretches of a word that no piece reaches across, such as its letters and the marks after them."""
        cuts = [i for i, pair in enumerate(zip(marked, marked[1:], strict=False), 1) if pair not in self.joined]
        return [marked[a:b] for a, b in zip([0, *cuts], [*cuts, len(marked)], strict=True)]

    def edges(self, marked: str) -> list[list[tuple[int, float, int]]]:
        """For each end in ``marked``: length, score and id of the pieces there, longest first.

        A character without a piece of its own gets an edge with the unknown id.
        """
        ends: list[list[tuple[int, float, int]]] = [[] for _ in marked]
        for end, piece in self.automaton.iter(marked):
            ends[end].append(piece)
        for found in ends:
            if not found or found[-1][0] != 1:
                found.append((1, self.unknown_score, self.unknown_id))
        return ends

    def ids_of(self, character: str) -> list[int]:
        """What stands for a character without a piece: its bytes, if the model has those."""
        return [self.bytes[b] for b in character.encode("utf-8", "replace")] if self.bytes else [self.unknown_id]
