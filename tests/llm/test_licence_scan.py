"""Licence names and passages against plain searches of short texts made up for the test."""

import numpy as np
import pytest

from paperlake.llm.licence_scan import LEAST_RUN, LicenceIndex, licence_texts, scan_licences


def plain_runs(words, text, least):
    """All runs of at least ``least`` words that ``words`` and ``text`` share and that can't be longer at either end."""
    found = set()
    for i in range(len(words)):
        for j in range(len(text)):
            n = 0
            while i + n < len(words) and j + n < len(text) and words[i + n] == text[j + n]:
                n += 1
            if n >= least and not (i and j and words[i - 1] == text[j - 1]):
                found.add((i + n, j + n, n))
    return found


def test_longest_runs_match_plain_search():
    random = np.random.default_rng(8)
    letters = np.array(list("abc"))
    for _ in range(60):
        texts = {str(i): " ".join(random.choice(letters, random.integers(2, 40))) for i in range(3)}
        index = LicenceIndex(texts, {"a b": "ab", "b c a": "bca"})
        words = random.choice(letters, 60).tolist()
        mentions, runs = [], {}
        codes = [sorted(letters.tolist(), key=lambda c: int(np.searchsorted(index.codes, code(c)))).index(w) for w in words]
        index.read(codes, 0, mentions, runs)
        assert sorted(mentions) == sorted([("ab", i) for i in range(59) if words[i:i + 2] == ["a", "b"]] + [("bca", i) for i in range(58) if words[i:i + 3] == ["b", "c", "a"]])
        for number, text in enumerate(texts.values()):
            least, held = min(LEAST_RUN, len(text.split())), plain_runs(words, text.split(), 1)
            # After each word only the longest run counts, and of these the ones that end there.
            best = {}
            for end, there, n in held:
                for back in range(n):
                    best[end - back] = max(best.get(end - back, 0), n - back)
            expected = {run for run in held if run[2] >= least and best[run[0]] == run[2] and best.get(run[0] + 1, 0) != run[2] + 1}
            assert expected == set(runs.get(number, []))


def code(word):
    from paperlake.llm.licence_scan import word_codes

    return word_codes(word)[0]


def test_passages_and_odd_rows(spark):
    texts = licence_texts()
    mit = texts["mit"].split()
    changed = mit[:60] + ["changed", "here"] + mit[62:110] + mit[115:]
    rows = [
        (1, "Title.\n" + texts["mit"] + " More."), (2, " ".join(changed)), (3, texts["bsd"] + texts["bsd"] + texts["apache"]), (4, " ".join(mit[:50])),
        (5, "Under the MIT\nLicense, the mit-license or the MIT Licenses."), (None, None), (7, ""), (7, "..."), (8, "word " * 50_000 + texts["gpl"]), (9, "Licensed under CC BY-NC 4.0."),
    ]
    found = scan_licences(spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, n_words int")).collect()
    spans = {row.doc_id: [(s.label, s.first_word, s.last_word) for s in row.spans] for row in found}
    size = lambda label: len(scan_words(texts[label]))
    assert spans[1] == [("mit", 1, size("mit"))] and found[0].spans[0].share == 1
    assert [s[0] for s in spans[2]] == ["mit"] and 0.9 < found[1].spans[0].share < 1
    assert spans[3] == [("bsd", 0, size("bsd") - 1), ("bsd", size("bsd"), 2 * size("bsd") - 1), ("apache", 2 * size("bsd"), 2 * size("bsd") + size("apache") - 1)]
    assert spans[4] == spans[5] == spans[7] == spans[None] == []
    assert [(m.label, m.word) for m in found[4].mentions] == [("mit", 2), ("mit", 5)]
    assert spans[8] == [("gpl", 50_000, 50_000 + size("gpl") - 1)] and spans[9] == [("cc-by-nc", 0, 6)]
    assert [row.n_words for row in found if row.doc_id in (None, 7)] == [0, 0, 0]


def scan_words(text):
    from paperlake.llm.licence_scan import word_codes

    return word_codes(text)


def test_own_texts_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "mit license")], "doc_id long, text string")
    assert [(row.mentions, row.spans) for row in scan_licences(docs, {}, {}).collect()] == [([], [])]
    assert scan_licences(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        scan_licences(docs, {"short": "word"}, {})
