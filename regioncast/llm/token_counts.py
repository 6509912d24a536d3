"""Token counts that follow edits without encoding whole texts again.

A text is cut into leaves of a few hundred characters at places where the tokeniser's words never
join: before a single space between two other characters.  The count of a text is therefore the sum of
its leaves' counts.  A segment tree over the leaves holds characters and tokens; an edit finds the leaves
that it touches from the character sums, encodes them again together with as many neighbours as the new
text needs to end at such places, and updates the sums above them.  Trees are plain arrays, so they can
be stored beside the texts and used for the next edits.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regioncast.llm.encoding import encode

LEAF_CHARACTERS = 256


def _safe(text: str, at: int) -> bool:
    """Whether the parts of ``text`` before and after ``at`` can be encoded on their own."""
    if at <= 0 or at >= len(text):
        return True
    return text[at] == " " and not text[at - 1].isspace() and at + 1 < len(text) and not text[at + 1].isspace()


class CountTree:
    """Characters and tokens of a text's leaves, summed up in a binary tree (root at 1)."""

    def __init__(self, characters: list[int], tokens: list[int]):
        self.leaves = 1 << max(0, (len(tokens) - 1).bit_length())
        empty = [0] * (self.leaves - len(tokens))
        self.characters = [0] * self.leaves + characters + empty
        self.tokens = [0] * self.leaves + tokens + empty
        for i in range(self.leaves - 1, 0, -1):
            self._sum(i)

    @classmethod
    def of(cls, text: str, folder: str) -> CountTree:
        cuts = [0]
        while cuts[-1] < len(text):
            at = cuts[-1] + LEAF_CHARACTERS
            while not _safe(text, at):
                space = text.find(" ", at + 1)
                at = space if space >= 0 else len(text)
            cuts.append(min(at, len(text)))
        parts = [text[a:b] for a, b in zip(cuts, cuts[1:])]
        return cls([len(p) for p in parts], [len(encode(folder, p)) for p in parts])

    def _sum(self, i: int) -> None:
        self.characters[i] = self.characters[2 * i] + self.characters[2 * i + 1]
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    def _set(self, leaf: int, characters: int, tokens: int) -> None:
        i = leaf + self.leaves
        self.characters[i], self.tokens[i] = characters, tokens
        while i > 1:
            i //= 2
            self._sum(i)

    def find(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at`` and where the leaf starts; the end belongs to the last one."""
        at = min(at, self.characters[1] - 1)
        i, start = 1, 0
        while i < self.leaves:
            i *= 2
            if at >= start + self.characters[i]:
                start += self.characters[i]
                i += 1
        return i - self.leaves, start

    def edit(self, text: str, start: int, end: int, new: str, folder: str) -> tuple[str, int]:
        """``text`` with characters start to end replaced, and how many characters were encoded for it."""
        start = max(0, min(start, len(text)))
        end = max(start, min(end, len(text)))
        changed = text[:start] + new + text[end:]
        if not text:
            self.__init__(*(lambda t: (t.characters[t.leaves :], t.tokens[t.leaves :]))(CountTree.of(changed, folder)))
            return changed, len(changed)
        grown = len(changed) - len(text)
        first, left = self.find(max(0, start - 1))
        last, right = self.find(end)
        right += self.characters[last + self.leaves]
        # both ends must still be places where words never join; one character of context is enough
        while not _safe(changed, left):
            first, left = self.find(left - 1)
        while not _safe(changed, right + grown):
            last, right = self.find(right)
            right += self.characters[last + self.leaves]
        region = changed[left : right + grown]
        for leaf in range(first + 1, last + 1):
            if self.characters[leaf + self.leaves]:
                self._set(leaf, 0, 0)
        self._set(first, len(region), len(encode(folder, region)))
        return changed, len(region)


def count_edited(docs: DataFrame, tokenizer_dir: str, with_text: bool = False) -> DataFrame:
    """(doc_id, n_before, n_tokens, n_characters, n_encoded, leaf_characters, leaf_tokens) per document, and
    ``with_text`` the edited text.

    ``docs`` needs doc_id, text and edits, an array of (start, end, text) that apply one after another,
    each to the text the one before left; other columns are ignored.  Positions are code points and are
    clipped to the text; a null edit, or one without positions, changes nothing, and null text is empty.
    ``n_encoded`` counts the characters encoded again.

    The two columns of leaves are what the next edits start from: where ``docs`` has them for its texts, only the
    regions that edits touch are encoded.  Where they are missing, null or do not add up to the text's length, the
    whole text is encoded first.
    """
    columns = _COLUMNS + ["text"] * with_text
    leaves = [c if c in docs.columns else F.lit(None).cast("array<int>").alias(c) for c in _COLUMNS[-2:]]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = []
                for row in batch.slice(at, 256).to_pylist():
                    text = row["text"] or ""
                    characters, tokens = row["leaf_characters"], row["leaf_tokens"]
                    if characters and tokens and len(characters) == len(tokens) and sum(characters) == len(text):
                        tree = CountTree(characters, tokens)
                    else:
                        tree = CountTree.of(text, tokenizer_dir)
                    before, encoded = tree.tokens[1], 0
                    for edit in row["edits"] or ():
                        if edit and edit["start"] is not None and edit["end"] is not None:
                            text, n = tree.edit(text, edit["start"], edit["end"], edit["text"] or "", tokenizer_dir)
                            encoded += n
                    own = slice(tree.leaves, None)
                    rows.append((row["doc_id"], before, tree.tokens[1], len(text), encoded, tree.characters[own], tree.tokens[own], text))
                types = [pa.int64()] * 5 + [pa.list_(pa.int32())] * 2 + [pa.string()]
                arrays = [pa.array(c, t) for c, t, _ in zip(zip(*rows), types, columns)]
                yield pa.RecordBatch.from_arrays(arrays, names=columns)

    kinds = dict.fromkeys(_COLUMNS[-2:], "array<int>") | {"text": "string"}
    return docs.select("doc_id", "text", "edits", *leaves).mapInArrow(count, ", ".join(f"{c} {kinds.get(c, 'long')}" for c in columns))


_COLUMNS = ["doc_id", "n_before", "n_tokens", "n_characters", "n_encoded", "leaf_characters", "leaf_tokens"]


def default_tokenizer_dir() -> str:
    """The folder of vocabulary files that the environment names."""
    return os.environ["TOKENIZER_DIR"]
