"""Token counts that follow edits without encoding whole documents again.

A document is held as a segment tree: its leaves are stretches of text that
end where no token can reach across (before a blank that follows a word), and
every node has the sums of characters and tokens below it. An edit finds its
leaves by the character sums, encodes only them, with a neighbour where the
edit removed the boundary, and updates the sums on the way up.

The edits here are redactions: e-mail addresses, network addresses and phone
numbers are replaced by placeholders.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RANKS = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARACTERS = 400

BOUNDARY = re.compile(r"(?<=\S)[ \n]")
PERSONAL = re.compile(r"(?P<email>[A-Za-z0-9._+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+)"
                      r"|(?P<address>\b\d{1,3}(?:\.\d{1,3}){3}\b)"
                      r"|(?P<phone>\+?\b\d(?:[ ()-]{0,2}\d){8,14}\b)")

Edit = tuple[int, int, str]


def token_counter(path: str) -> Callable[[str], int]:
    """Counts tokens with the ranks of a ``tiktoken`` file."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    return lambda text: len(encode(text))


class TokenTree:
    """The token count of one text under edits."""

    def __init__(self, text: str, count: Callable[[str], int], leaf_characters: int = LEAF_CHARACTERS):
        self.count, self.leaves, self.encoded = count, [], 0
        start = 0
        while start < len(text) or not self.leaves:
            cut = BOUNDARY.search(text, start + leaf_characters)
            end = cut.start() if cut else len(text)
            self.leaves.append(text[start:end])
            start = end
        self.first = 1 << (len(self.leaves) - 1).bit_length()
        self.characters, self.tokens = [0] * (2 * self.first), [0] * (2 * self.first)
        for leaf, part in enumerate(self.leaves, self.first):
            self.characters[leaf], self.tokens[leaf] = len(part), count(part)
        for node in range(self.first - 1, 0, -1):
            self._add_up(node)

    @property
    def total(self) -> int:
        return self.tokens[1]

    def _add_up(self, node: int) -> None:
        self.characters[node] = self.characters[2 * node] + self.characters[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def _find(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and the character's place in it; the end lies in the last leaf with text."""
        if position >= self.characters[1]:
            leaf = self._beside(len(self.leaves), -1)
            return (0, 0) if leaf is None else (leaf, len(self.leaves[leaf]))
        node = 1
        while node < self.first:
            node *= 2
            if position >= self.characters[node]:
                position -= self.characters[node]
                node += 1
        return node - self.first, position

    def _beside(self, leaf: int, step: int) -> int | None:
        """The next leaf with text in a direction."""
        leaf += step
        while 0 <= leaf < len(self.leaves):
            if self.leaves[leaf]:
                return leaf
            leaf += step
        return None

    def replace(self, start: int, end: int, text: str) -> None:
        """Replaces the characters from ``start`` to before ``end`` of the current text."""
        low, at = self._find(start)
        high, until = self._find(end)
        text = self.leaves[low][:at] + text + self.leaves[high][until:]
        before = self._beside(low, -1)
        while before is not None and not (text and BOUNDARY.match(self.leaves[before][-1] + text, 1)):
            text, low = self.leaves[before] + text, before
            before = self._beside(low, -1)
        after = self._beside(high, 1)
        while after is not None and text and not BOUNDARY.match(text[-1] + self.leaves[after], 1):
            text, high = text + self.leaves[after], after
            after = self._beside(high, 1)
        for leaf in range(low, high + 1):
            self.leaves[leaf] = text if leaf == low else ""
            self.characters[self.first + leaf] = len(self.leaves[leaf])
            self.tokens[self.first + leaf] = self.count(text) if leaf == low else 0
        self.encoded += len(text)
        low, high = self.first + low, self.first + high
        while low > 1:
            low, high = low // 2, high // 2
            for node in range(low, high + 1):
                self._add_up(node)


def redactions(text: str) -> list[Edit]:
    """The edits that hide personal data, in order of the text."""
    return [(m.start(), m.end(), f"<{m.lastgroup}>") for m in PERSONAL.finditer(text)]


def count_edited(docs: DataFrame, path: str, edits: Callable[[str], list[Edit]] = redactions) -> DataFrame:
    """Token counts of every row of ``docs`` (doc_id, text) before and after its edits.

    ``edits`` gives the replacements of a text, in its own positions, in order
    and without overlap. NULL counts as the empty text, which has no tokens.
    """

    @F.arrow_udf("n_tokens long, n_edits long, n_tokens_edited long, n_characters_encoded_again long")
    def counts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = token_counter(path)
        names = ["n_tokens", "n_edits", "n_tokens_edited", "n_characters_encoded_again"]
        for batch in texts:
            columns: list[list[int]] = [[], [], [], []]
            for item in batch:
                text = item.as_py() or ""
                tree, changes = TokenTree(text, count), edits(text)
                before = tree.total
                for start, end, new in reversed(changes):
                    tree.replace(start, end, new)
                for column, value in zip(columns, (before, len(changes), tree.total, tree.encoded)):
                    column.append(value)
            yield pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    return docs.select("doc_id", counts(docs["text"]).alias("c")).select("doc_id", "c.*")


def redacted_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document before and after personal data is hidden."""
    return count_edited(spark.read.parquet(f"{folder}/documents.parquet"),
                        os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
