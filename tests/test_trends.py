"""Top authors against a brute-force count, with ties at the cut and decoding after it."""

import random
import re
from collections import Counter

from paperlake.functions.latex import decode_latex
from paperlake.operators import trends as T


def test_top_authors_match_brute_force(spark):
    rnd = random.Random(3)
    # Made-up author names, some with LaTeX escapes and some only differing by one.
    names = ["A. Smith", "B. Jones", "Klav\\v{z}ar, S.", "Klavžar S.", "C. M\\\"uller", "D. Lee", "E. Kim",
             "F. Zhou", "G. Rossi", "H. Ito", "I. Novak", "J. Silva"]
    rows = []
    for i in range(60):
        picked = rnd.sample(names, rnd.randint(1, 4))
        sep = rnd.choice([", ", " and ", ", and ", " ,  "])
        rows.append((f"p{i}", sep.join(picked), 2023))
    rows.append(("p98", None, 2023))
    rows.append(("p99", "", 2023))
    kpi = spark.createDataFrame(rows, "id string, authors string, year int")
    counts = Counter()
    for _, authors, _ in rows:
        for piece in re.split(r",\s*|\s+and\s+", authors or ""):
            piece = piece.strip()
            if piece:
                counts[piece] += 1
    top = sorted(counts.items(), key=lambda t: (-t[1], t[0].encode("utf-8")))[:5]
    want = [(decode_latex(name), n) for name, n in top]
    got = [(r["author"], r["count"]) for r in T.top_authors(kpi, 5).collect()]
    assert sorted(got) == sorted(want)
