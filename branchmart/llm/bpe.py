"""BPE tokens by a tokenization automaton built from a tokenizer's merge list.

The automaton reads tokens, and a run of tokens leads through it exactly if
byte-pair encoding would cut their text so. It starts as one state that
accepts every symbol. Each merge u+v then adds a gadget: wherever an arc u is
followed by an arc v, an arc uv bridges both, and the state behind u loses v.
The full table of arcs would have billions of cells, so an arc is resolved
through the gadgets when it is first used and then kept in the table.

A word is encoded by the one path that spells it, and tokens are decoded by
writing out the labels of their arcs.

The vocabulary file is one of the ``tokenizers`` library (lower-casing BPE
with word ends); only its tables are read.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY = "word_bpe_49k.json"
KEPT_WORDS = 300_000
KEPT_ARCS = 400_000
ROWS_AT_ONCE = 500
CONTROLS = re.compile("[\x1c-\x1f]")


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: printable Latin-1 characters themselves, the rest from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class TokenLengths(dict):
    """For the next three letters of a word: the lengths that a token there can have, longest first."""

    def __init__(self, by_start: dict[str, set[int]]):
        self.by_start = by_start

    def __missing__(self, letters: str) -> tuple[int, ...]:
        found = {1} | self.by_start.get(letters, set()) | self.by_start.get(letters[:2], set())
        lengths = self[letters] = tuple(sorted(found, reverse=True))
        return lengths


class TokenAutomaton:
    def __init__(self, merges: list[tuple[str, str]]):
        self.born = {u + v: rank for rank, (u, v) in enumerate(merges)}
        self.parts = {u + v: (u, v) for u, v in merges}
        self.cut = {pair: rank for rank, pair in enumerate(merges)}
        self.arcs: dict[tuple[str, str], bool] = {}
        by_start: dict[str, set[int]] = {}
        for token in self.born:
            plain = token.removesuffix("</w>")
            by_start.setdefault(plain[:3], set()).add(len(plain))
        self.lengths = TokenLengths(by_start)

    def arc(self, state: str, token: str) -> bool:
        """Whether ``token`` may follow the token that led to ``state`` (at the start: the empty string)."""
        if len(self.arcs) > KEPT_ARCS:
            self.arcs.clear()
        known = token in self.born or len(token.removesuffix("</w>")) == 1
        found = self.arcs[state, token] = known and (not state or self._resolve(state, token))
        return found

    def _resolve(self, state: str, token: str) -> bool:
        born, now = self.born, len(self.cut)
        while True:
            if self.cut.get((state, token), now) < now:
                return False
            state_born, token_born = born.get(state, -1), born.get(token, -1)
            if state_born > token_born:
                # this state began as a copy of the one behind its second part
                state, now = self.parts[state][1], state_born
            elif token_born > state_born:
                # this arc was laid over one of its first part; a merge u+u takes the leftmost pair first
                first, second = self.parts[token]
                token, now = first, token_born + (first == second)
            elif token_born < 0:
                return True
            else:
                # the new arc also leaves the state that it leads to, if its first part did
                (token, state), now = self.parts[token], token_born

    def encode(self, letters: str) -> list[str]:
        """The tokens of one word, given in byte letters.

        Longest tokens are tried first. Only one path spells any beginning of
        a word, so a place that was left again is never entered a second time.
        """
        size, arcs, lengths = len(letters), self.arcs, self.lengths
        path, ends, dead = [""], [0], set()
        trials = [iter(lengths[letters[:3]])]
        start = 0
        while start < size:
            state = path[-1]
            for length in trials[-1]:
                end = start + length
                if end > size or end in dead:
                    continue
                token = letters[start:end] if end < size else letters[start:] + "</w>"
                follows = arcs.get((state, token))
                if follows is None:
                    follows = self.arc(state, token)
                if follows:
                    path.append(token)
                    ends.append(end)
                    trials.append(iter(lengths[letters[end:end + 3]]))
                    break
            else:
                dead.add(start)
                path.pop(), ends.pop(), trials.pop()
            start = ends[-1]
        return path[1:]


class WordIds(dict):
    """Words to their token ids, encoded at first sight; emptied when it holds ``KEPT_WORDS``."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= KEPT_WORDS:
            self.clear()
        ids = self[word] = self.encode(word)
        return ids


class WordTokenizer:
    """Texts to token ids and back, with the tables of one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.ids = spec["model"]["vocab"]
        self.automaton = TokenAutomaton([tuple(m) for m in spec["model"]["merges"]])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = {i: t for t, i in (self.ids | self.special).items()}
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(split.replace(r"\s", r"\p{White_Space}")).findall
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.letters = byte_letters()
        self.spaces = regex.compile(r"\P{White_Space}+").findall
        self.by_word, self.by_chunk = WordIds(self.encode_word), WordIds(self.encode_chunk)

    def encode_word(self, word: str) -> tuple[int, ...]:
        letters = "".join(map(self.letters.__getitem__, word.encode()))
        return tuple(map(self.ids.__getitem__, self.automaton.encode(letters)))

    def encode_chunk(self, chunk: str) -> tuple[int, ...]:
        """Ids of text without white space, where the split pattern finds the same words as in the whole text."""
        words = self.words(chunk)
        return self.by_word[words[0]] if len(words) == 1 else tuple(chain.from_iterable(
            map(self.by_word.__getitem__, words)))

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for part in self.marks.split(text) if "<|" in text else (text,):
            if part in self.special:
                ids.append(self.special[part])
                continue
            # one character at a time, a capital sigma becomes the same letter everywhere
            plain = (part if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ")).lower()
            # split() also drops four control characters that are no white space to the pattern
            chunks = self.spaces(plain) if CONTROLS.search(plain) else plain.split()
            ids.extend(chain.from_iterable(map(self.by_chunk.__getitem__, chunks)))
        return ids

    def decode(self, ids: list[int]) -> str:
        """The arc labels of the tokens, separated by spaces, as this vocabulary's own decoder writes them."""
        return " ".join(map(self.labels.__getitem__, ids))


def token_columns(path: str):
    """A column function: text to struct(ids, decoded). NULL counts as the empty text, which has no tokens."""

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def tokens(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = WordTokenizer(path)
        digits = {i: str(i) for i in tokenizer.labels}
        for batch in texts:
            rows = []
            for text in batch:
                ids = tokenizer.encode(text.as_py() or "")
                rows.append((len(ids), hashlib.sha256(" ".join(map(digits.__getitem__, ids)).encode()).hexdigest(),
                             hashlib.sha256(tokenizer.decode(ids).encode()).hexdigest()))
            counts, encoded, decoded = zip(*rows) if rows else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())],
                names=["n_tokens", "ids_sha256", "decoded_sha256"])

    return tokens


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, ids: array<int>) of every row of ``docs``."""

    @F.arrow_udf("array<int>")
    def ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = WordTokenizer(path)
        for batch in texts:
            parts = [pa.array([tokenizer.encode(t.as_py() or "") for t in batch[start:start + ROWS_AT_ONCE]],
                              pa.list_(pa.int32())) for start in range(0, max(1, len(batch)), ROWS_AT_ONCE)]
            yield pa.concat_arrays(parts)

    return docs.select("doc_id", ids(docs["text"]).alias("ids"))


def token_digests(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every row of ``docs``."""
    return docs.select("doc_id", token_columns(path)(docs["text"]).alias("t")).select("doc_id", "t.*")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, as digests of the ids and of the decoded text."""
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"),
                         os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
