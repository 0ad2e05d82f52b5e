from salestream.llm.boilerplate import drop_boilerplate


def test_lines_of_many_sites_go_and_copies_stay(spark):
    """Documents made up for the test: a notice on 12 sites, one on 3, and an article copied to 12 sites."""
    rows = []
    for i in range(12):
        rows.append((i, f"own {i}\nAll rights reserved.\n\nmore {i}", f"s{i}"))
        rows.append((100 + i, "copied title\ncopied middle\ncopied end", f"s{i}"))
        rows.append((200 + i, f"text {i}\nhouse rule\nlast {i}", f"s{i % 3}"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = {r.doc_id: (r.text, r.n_lines_removed) for r in drop_boilerplate(docs).collect()}
    assert got[0] == (rows[0][1], 0)
    assert all(got[i] == (f"own {i}\n\nmore {i}", 1) for i in range(1, 12))
    assert all(got[r[0]] == (r[1], 0) for r in rows if r[0] >= 100)


def test_every_line_of_shared_menus_and_footers_goes(spark):
    """Pages made up for the test: a menu of two lines, a notice between blank lines, and a footer of three."""
    rows = [(i, f"Home\nContact\nown {i}\n\nSubscribe now\n\nmore {i}\nTerms\nPrivacy\nImprint", f"s{i}") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = {r.doc_id: (r.text, r.n_lines_removed) for r in drop_boilerplate(docs).collect()}
    assert got == {0: (rows[0][1], 0)} | {i: (f"own {i}\n\n\nmore {i}", 6) for i in range(1, 12)}


def test_blank_lines_stay_whatever_ends_them(spark):
    """Texts made up for the test, with line ends of two characters."""
    rows = [(i, f"own {i}\r\n\r\nAll rights reserved.\r\n \t\r\nmore {i}", f"s{i}") for i in range(12)]
    got = drop_boilerplate(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    assert {r.text for r in got if r.doc_id} == {f"own {i}\r\n\r\n \t\r\nmore {i}" for i in range(1, 12)}


def test_near_the_limit_sites_are_counted_exactly(spark):
    for sites, removed in ((7, 0), (8, 7)):
        rows = [(i, f"own {i}\nnotice\nmore {i}", f"s{i}") for i in range(sites)]
        docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
        assert drop_boilerplate(docs).where("n_lines_removed > 0").count() == removed


def test_odd_rows_stay(odd_docs):
    got = drop_boilerplate(odd_docs)
    assert sorted(map(str, got.drop("n_lines_removed").collect())) == sorted(map(str, odd_docs.collect()))
    assert drop_boilerplate(odd_docs.limit(0)).count() == 0
