"""Topics, their terms and their typical papers, against plain NumPy."""

from collections import defaultdict

import numpy as np
from paperlake.plans import evaluation


def test_topics_of_stored_papers(spark, data_root):
    root = f"{data_root}/sf0.1"
    rows = evaluation.topic_map(spark, root).collect()
    vectors = {row.id: np.array(row.embedding, float) for row in evaluation.abstract_vectors(spark, root).collect()}
    topics = defaultdict(list)
    for row in rows:
        topics[row.topic].append((row.place, row.id))
    assert sorted(topics) == list(range(20)) and len({row.id for row in rows}) == len(rows)
    means = np.array([np.mean([vectors[name] for _, name in topics[t]], axis=0) for t in range(20)])
    for topic, papers in topics.items():
        away = {name: np.linalg.norm(vectors[name] - means, axis=1) for _, name in papers}
        assert all(distances[topic] <= distances.min() * (1 + 1e-6) for distances in away.values())
        assert [name for _, name in sorted(papers)] == sorted(away, key=lambda name: (round(away[name][topic], 6), name))
        assert sorted(place for place, _ in papers) == list(range(1, len(papers) + 1))
    weights = defaultdict(dict)
    for row in evaluation.tfidf_vectors(spark, root).where("field = 'abstract'").collect():
        weights[row.id][row.term] = row.weight
    mean = lambda names, term: sum(weights[name].get(term, 0) for name in names) / len(names)
    names = [row.id for row in rows]
    for topic in (0, 7, 19):
        own = [name for _, name in topics[topic]]
        terms = {term for name in own for term in weights[name]}
        best = sorted(terms, key=lambda term: (-round(mean(own, term) - mean(names, term), 6), term))[:5]
        assert next(row.terms for row in rows if row.topic == topic) == best
