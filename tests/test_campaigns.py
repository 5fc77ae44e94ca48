"""Near copies against a search over all pairs. All texts are made up for the tests."""

import random
from itertools import combinations

from chorus.operators.campaigns import _candidates, near_copy_campaigns
from chorus.operators.components import linked_groups


def groups_of(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_linked_groups_match_union_find(spark):
    rnd = random.Random(3)
    links = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(170)]
    links += [(n, n + 1) for n in range(400, 460)] + [(500, n) for n in range(480, 540)]
    got = linked_groups(spark.createDataFrame(links, "a long, b long"))
    nodes = {n for a, b in links if a != b for n in (a, b)}
    rows = got.collect()
    assert len(rows) == len(nodes) and {r.node: r.root for r in rows} == groups_of(nodes, links)
    assert linked_groups(spark.createDataFrame([], "a long, b long")).count() == 0


def test_campaigns_match_a_search_over_all_pairs(spark):
    rnd = random.Random(5)
    words = [f"word{i}" for i in range(400)]
    texts = []
    for _ in range(12):  # adverts that drift: each copy changes a word of an earlier one
        family = [[rnd.choice(words) for _ in range(24)]]
        for _ in range(rnd.randrange(25)):
            copy = list(rnd.choice(family))
            copy[rnd.randrange(24)] = rnd.choice(words)
            family.append(copy)
        texts += family
    texts += [[rnd.choice(words) for _ in range(rnd.randrange(12))] for _ in range(200)]
    rows = [("comment", str(i), rnd.choice(["@a", "@b", "@c", "@d", None]), " ".join(t)) for i, t in enumerate(texts)]
    rows += [("reply", str(i), f"@{i}", "Buy it NOW:\tbest\nprice 😀 ever!" if i % 2 else "buy it, now best price ever") for i in range(4)]
    rows += [("reply", f"short{i}", f"@{i}", "only four words here") for i in range(4)] + [("reply", "null", "@a", None)]

    terms = {(s, i): "".join(c if c.isalnum() else " " for c in (t or "").lower()).split() for s, i, _, t in rows}
    pairs = {key: set(zip(t, t[1:])) for key, t in terms.items() if len(t) >= 5}
    near = [(a, b) for a, b in combinations(pairs, 2) if 10 * len(pairs[a] & pairs[b]) >= 7 * len(pairs[a] | pairs[b])]
    root = groups_of(pairs, near)
    author = {(s, i): a for s, i, a, _ in rows}
    wrote = {}
    for key, r in root.items():
        wrote.setdefault(r, set()).add(author[key])
    want = {key: r for key, r in root.items() if len(wrote[r] - {None}) >= 3}

    got = {(r.source, r.text_id): r.campaign for r in near_copy_campaigns(
        spark.createDataFrame(rows, "source string, text_id string, author_name string, text string")).collect()}
    assert set(got) <= set(want) and len(got) >= 0.95 * len(want)
    joined = {}
    for key, campaign in got.items():
        joined.setdefault(campaign, set()).add(want[key])
    assert all(len(found) == 1 for found in joined.values())
    assert {("reply", str(i)) for i in range(4)} <= set(got)


def test_names_of_texts_are_not_shuffled_by_bucket(spark):
    sets = spark.createDataFrame([("a", [1, 2, 3]), ("b", [2, 3, 4])], "node string, pairs array<long>")
    plan = _candidates(sets)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(bucket") == 1 and "min(struct" not in plan.split("Exchange hashpartitioning(bucket")[1]
