import random

from cellload.llm.components import connected_components


def test_components_equal_a_search(spark):
    r = random.Random(6)
    path = random.Random(7).sample(range(1000, 1040), 40)
    links = [(r.randrange(120), r.randrange(120)) for _ in range(70)] + list(zip(path, path[1:], strict=False))
    links += [(2050, i) for i in range(2000, 2100)] + [(5, 5), (7000, 7000)]  # a star whose hub isn't its smallest id
    near = {}
    for a, b in links:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    want = {}
    for start in sorted(near):
        todo = [start] if start not in want else []
        while todo:
            x = todo.pop()
            if x not in want:
                want[x] = start
                todo += near[x]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {x.id: x.component for x in found} == want and len(found) == len(want)
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
