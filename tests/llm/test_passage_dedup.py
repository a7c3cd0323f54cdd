"""Removed passages against a search of every window, in order of the corpus."""

import random

import pytest

from branchmart.llm import passage_dedup
from branchmart.llm.passage_dedup import SuffixAutomaton, drop_earlier_passages, earlier_passages


def brute_force(rows, window):
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words, gone = (text or "").encode().split(), set()
        for i in range(len(words) - window + 1):
            run = tuple(words[i:i + window])
            if run in seen:
                gone.update(range(i, i + window))
            seen.add(run)
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        out.append((doc_id, len(words), len(gone), kept))
    return out


@pytest.mark.parametrize("window", [2, 6, 20])
def test_passages_equal_brute_force(spark, window):
    pick = random.Random(window)
    shared = [[f"p{pick.randint(0, 30)}" for _ in range(pick.randint(3, 60))] for _ in range(12)]
    rows = []
    for doc_id in range(150):
        words = []
        for _ in range(pick.randint(0, 4)):
            words += [pick.choice("abcdefgh") for _ in range(pick.randint(0, 15))]
            passage = pick.choice(shared)
            cut = pick.randint(0, 10)
            words += passage[cut:] * pick.choice([1, 1, 3])
        rows.append((doc_id, pick.choice([" ", "\n ", "\x0b"]).join(words)))
    rows += [(200, None), (201, ""), (202, "z " * 20_000), (203, "ü é " * 300), (204, "ü é " * 300)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, tag int").repartition(5)
    assert sorted(map(tuple, drop_earlier_passages(docs, window).collect())) == brute_force(rows, window)


def test_a_common_phrase_does_not_gather_different_passages(spark, monkeypatch):
    pick = random.Random(3)
    phrase = [f"p{i}" for i in range(15)]
    rows = [(i, " ".join([*pick.choices("abcdefgh", k=30), *phrase, *pick.choices("abcdefgh", k=30)])) for i in range(60)]
    rows += [(100 + i, "x y " + " ".join(rows[i][1].split()[8:60])) for i in range(0, 60, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)

    def gathered(pieces, window):
        held = list(pieces)
        texts = {text for _, text, _ in held}
        assert len(texts) <= 5, f"{len(texts)} different pieces in one task"
        return earlier_passages(iter(held), window)

    monkeypatch.setattr(passage_dedup, "earlier_passages", gathered)
    assert sorted(map(tuple, drop_earlier_passages(docs, crowded=5).collect())) == brute_force(rows, 20)


def test_repeated_rows_and_empty_tables(spark):
    text = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, "x")], "doc_id long, text string")
    got = sorted((str(r.doc_id), r.n_removed) for r in drop_earlier_passages(docs).collect())
    assert got == [("1", 0), ("1", 0), ("2", 50), ("None", 0)]
    assert drop_earlier_passages(docs.limit(0)).count() == 0


def test_automaton_knows_every_run():
    known = SuffixAutomaton()
    known.add(list("abcbc"))
    known.add(list("cabba"))
    assert list(known.known_spans(list("xabcabb"), 3)) == [(1, 4), (3, 6), (3, 7)]
