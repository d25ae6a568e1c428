from pyspark.sql import functions as F

from plantel.llm import fixity as X


def test_audit_finds_every_damaged_record(spark):
    pages = spark.createDataFrame([(i, f"http://host/{i}", "x" * (i * 37 % 9000)) for i in range(400)] + [(None, None, None)],
                                  "page_id bigint, url string, html string")
    origin = X.archive_files(pages, 3)
    mirror = (origin.where("record_id is null or record_id not in (5, 77)")
              .withColumn("record", F.expr("case when record_id in (8, 399) then concat(record, '!') else record end")))
    extra = spark.createDataFrame([(1, 10**10, 1000, "new")], "file bigint, offset bigint, record_id bigint, record string")
    found = {r.record_id: r.held_by for r in
             X.audit(X.as_replicas({"a": origin, "b": mirror.unionByName(extra)}), 2).collect()}
    assert found == {5: ["a"], 77: ["a"], 8: ["a", "b"], 399: ["a", "b"], 1000: ["b"]}
    assert X.audit(X.as_replicas({"a": origin, "b": origin}), 2).count() == 0


def test_records_lie_end_to_end(spark):
    pages = spark.createDataFrame([(i % 3, "u", "é" * i) for i in range(20)], "page_id bigint, url string, html string")
    at = 0
    for r in X.archive_files(pages, 1).orderBy("offset").collect():
        assert r.offset == at
        at += len(r.record.encode())


def test_odd_rows(spark):
    rows = [("a", 0, 0, 1, None), ("b", 0, 0, 1, ""), ("a", None, 3, 2, "x"), ("a", 1, 0, 3, "y"), ("a", 1, 0, 3, "y"), ("b", 1, 0, 3, "y")]
    table = spark.createDataFrame([(*r, 1) for r in rows],
                                  "replica string, file bigint, offset bigint, record_id bigint, record string, at int")
    assert [r.record_id for r in X.audit(table, 2).collect()] == [3]
    assert X.audit(table.limit(0), 2).count() == 0


def test_record_twice_in_one_copy_does_not_stand_for_the_other(spark):
    rows = [("a", 0, 0, 1, "x"), ("a", 0, 0, 1, "x"), ("a", 0, 9, 2, "y"), ("b", 0, 9, 2, "y")]
    table = spark.createDataFrame(rows, "replica string, file bigint, offset bigint, record_id bigint, record string")
    assert [(r.record_id, r.held_by) for r in X.audit(table, 2).collect()] == [(1, ["a", "a"])]
