"""Vector links against all pairs, and archives against the pages they hold."""

import hashlib

import numpy as np

from cellload.llm import vector_links, warc


def test_vector_links_match_all_pairs(spark):
    r = np.random.default_rng(1)
    centres = r.normal(size=(12, 16))
    vectors = [(centres[i % 12] + r.normal(size=16) * 0.15).tolist() for i in range(150)]
    vectors += [vectors[3], vectors[3], None, [0.0] * 16, [float("nan")] * 16, [1.0] * 3]
    rows = [(i, v, "x", 5) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, leaf string, copies int")
    x = np.array(vectors[:152], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = x @ x.T >= 0.95
    np.fill_diagonal(linked, False)
    group = np.arange(152)
    for _ in range(152):
        group = np.minimum(group, np.where(linked, group[None, :], 999).min(1))
    found = {r.vec_id: r for r in vector_links.link_vectors(df).collect()}
    assert len(found) == len(vectors) and linked.sum() > 100
    for i in range(len(vectors)):
        expected = (int(linked[i].sum()), int(group[i])) if i < 152 else (0, i)
        assert (found[i].n_links, found[i].component_id) == expected
        assert found[i].kept == (expected[1] == i)
    assert vector_links.link_vectors(df.where("false")).collect() == []


def test_archives_hold_each_payload_once(spark):
    long_page = "<p>é</p>" * 200
    pages = [(1, "http://a.example/1", long_page), (2, None, None), (3, "http://a.example/3", "short"), (4, "http://b.example", "short"),
             (5, "http://b.example/5\nx", long_page), (6, "", long_page), (7, "http://c.example", "\r\n\r\n" + long_page)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "'x' AS digest")
    found = {r.page_id: r for r in warc.archive_round_trip(df).collect()}
    for page, _, html in pages:
        payload = (html or "").encode()
        assert (found[page].payload_bytes, found[page].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (found[page].record_type, found[page].refers_to) == (("revisit", 6) if page in (1, 5) else ("response", None))
    capture = warc.read_captures(warc.write_archives(df)).where("metadata.fields['page-id'] = '3'").first()
    assert capture.request.concurrent_to == capture.metadata.concurrent_to == capture.response.record_id
    assert warc.archive_round_trip(df.where("false")).collect() == []


def test_vectors_link_within_their_length(spark):
    vectors = [[1.0, 0.0], [0.0, 1.0], [1.0, 0.01], [1.0, 2.0, 3.0], [1.0, 2.0, 3.0], [2.0, 4.0, 6.1], [5.0]]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_links.link_vectors(df).collect()}
    assert found == {0: (1, 0), 1: (0, 1), 2: (1, 0), 3: (2, 3), 4: (2, 3), 5: (2, 3), 6: (0, 6)}


def test_pairs_of_tiles_travel_without_their_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "TILE", 16)
    monkeypatch.setattr(vector_links, "LEAF_SAMPLE", 10_000)
    frame, sent = type(spark.range(1)), []
    run = frame.mapInArrow

    def watched(self, function, schema, *more):
        sent.append((function.__name__, self.schema))
        return run(self, function, schema, *more)

    monkeypatch.setattr(frame, "mapInArrow", watched)
    vectors = np.random.default_rng(2).normal(size=(100, 8))
    rows = [(i, v.tolist()) for i, v in enumerate([*vectors, *vectors * 2, *vectors])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_links.link_vectors(df).collect()}
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1)[:, None]
    links = (x @ x.T >= 0.95).sum(1) - 1
    assert all(found[i][0] == links[i] and found[i][1] <= i % 100 for i in range(300))
    compared = [schema for name, schema in sent if name == "compare"]
    assert compared and all(f.dataType.simpleString() == "bigint" for schema in compared for f in schema)


def test_close_pairs_are_found_in_blocks(monkeypatch):
    r = np.random.default_rng(3)
    single, run = [], np.einsum
    monkeypatch.setattr(np, "einsum", lambda how, x, y: single.append(len(x)) or run(how, x, y))
    for dims in (1, 5, 8, 9, 64):
        a = r.normal(size=(700, dims))
        b = np.concatenate((r.normal(size=(290, dims)), a[:10], a[:10] + r.normal(size=(10, dims)) * 0.02))
        a, b = (m / np.linalg.norm(m, axis=1)[:, None] for m in (a, b))
        i, j = vector_links._close(a, b, 0.95)
        found, linked = set(zip(i.tolist(), j.tolist(), strict=True)), set(zip(*np.nonzero(a @ b.T >= 0.95), strict=True))
        assert linked and found >= linked
        assert all(a[x] @ b[y] >= 0.9499 for x, y in found)
    # Few pairs are taken out of their block, though most random ones are open after the first components.
    assert max(single) <= max(700, 512 * 310 // 100)


def test_vectors_are_checked_once_in_a_pass(spark, monkeypatch):
    plans, run = [], vector_links.principal_axes

    def watched(vectors, dims):
        plans.append(vectors.select("embedding")._jdf.queryExecution().optimizedPlan().toString())
        return run(vectors, dims)

    monkeypatch.setattr(vector_links, "principal_axes", watched)
    vectors = [[1.0, 0.0], [2.0, 0.0], None, [0.0, 0.0], [1.0, None], [None, None], [float("inf"), 1.0], [], [-1.0, 0.0]]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_links.link_vectors(df).collect()}
    assert found == {0: (1, 0), 1: (1, 0)} | {i: (0, i) for i in range(2, 9)}
    assert [p.count("exists(") for p in plans] == [2]  # one for unsound components, one for a component other than zero
