from collections import Counter

import pytest

from matchday.llm.common import pick
from matchday.llm.neighbours import compared_with_next


@pytest.mark.parametrize("ranges", [2, 400])
def test_every_text_meets_the_next_one(spark, docs, ranges):
    rows = pick(docs, doc_id="doc_id", text="text").na.fill("")
    given = sorted(((r.doc_id, r.text) for r in rows.collect()), key=lambda r: (r[0] is None, -(r[0] or 0)))
    got = compared_with_next(rows, lambda own, behind: (own, behind), "own string, behind string", ranges).collect()
    assert Counter((r.doc_id, r.own) for r in got) == Counter(given) == Counter((d, t) for d, t in given)
    assert Counter(r.behind for r in got) == Counter(t for _, t in given)
    wanted = {own[0]: behind[1] for own, behind in zip(given, given[1:] + given[:1])}
    alone = {d for d, n in Counter(d for d, _ in given).items() if n == 1}
    assert all(r.behind == wanted[r.doc_id] for r in got if r.doc_id in alone)
    assert compared_with_next(rows.where("false"), lambda own, behind: (own,), "own string", ranges).count() == 0
