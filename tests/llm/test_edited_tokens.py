"""Token trees under edits against encoding the edited text afresh."""

import os
import random

from branchmart.llm.edited_tokens import PERSONAL, RANKS, TokenTree, count_edited, token_counter

PATH = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def test_random_edits():
    count, pick = token_counter(PATH), random.Random(1)
    pieces = ["ab", " ", "  ", "\n", "it's", "!!", "\x1c", " ", "9", "é"]
    for _ in range(3000):
        text = "".join(pick.choices(pieces, k=pick.randint(0, 40)))
        tree = TokenTree(text, count, leaf_characters=3)
        for _ in range(5):
            start = pick.randint(0, len(text))
            end, new = pick.randint(start, len(text)), "".join(pick.choices(pieces, k=pick.randint(0, 4)))
            tree.replace(start, end, new)
            text = text[:start] + new + text[end:]
            assert "".join(tree.leaves) == text and tree.total == count(text)


def test_only_the_touched_part_is_encoded_again():
    tree = TokenTree("some words here " * 5000, token_counter(PATH))
    tree.replace(40_000, 40_004, "other")
    assert 0 < tree.encoded < 1500


def test_redacted_documents(spark):
    # invented addresses and numbers
    rows = [(1, "mail jo.doe@example.com or call +49 170 1234567 now"), (2, None), (2, ""), (None, "host 10.0.0.12 up"),
            (3, "a@b.example " * 5000)]
    count = token_counter(PATH)
    got = count_edited(spark.createDataFrame(rows, "doc_id long, text string"), PATH).collect()
    for row, (doc_id, text) in zip(got, rows):
        edited, edits = PERSONAL.subn(lambda m: f"<{m.lastgroup}>", text or "")
        assert (row.doc_id, row.n_tokens, row.n_edits, row.n_tokens_edited) == (
            doc_id, count(text or ""), edits, count(edited))
    assert [r.n_edits for r in got] == [2, 0, 0, 1, 5000]
