"""Jobs that keep the category classifier in shape."""

import hashlib
from collections import Counter, defaultdict

from textlens.plans import classifier, upkeep
from textlens.sources.tables import read_reviews


def test_audit_never_judges_a_text_by_a_model_that_saw_it(spark, sf0001):
    texts = defaultdict(set)
    for r in read_reviews(spark, sf0001).collect():
        texts[r.review_id, r.category].add(int(hashlib.md5(f"1:{r.review_text}".encode()).hexdigest()[:8], 16) % 3)
    rows = upkeep.audit_category_labels(spark, sf0001).collect()
    assert Counter((r.review_id, r.category) for r in rows) == Counter(
        (r.review_id, r.category) for r in classifier.nonempty_documents(spark, sf0001).collect())
    assert all(r.fold in texts[r.review_id, r.category] for r in rows)
    assert all(r.margin_gap is None or (r.margin_gap == 0) == (r.predicted_category == r.category) for r in rows)
    assert min(r.margin_gap for r in rows if r.margin_gap is not None) >= 0
    majority = Counter(r.category for r in rows).most_common(1)[0][1]
    assert sum(r.category == r.predicted_category for r in rows) >= majority / 2
