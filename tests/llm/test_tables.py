"""What stays in the shared folder once a result is stored."""

import os

from counterwatch.llm.tables import stored, stored_alone


def folder(table):
    return os.path.dirname(table.inputFiles()[0].removeprefix("file://"))


def test_only_the_result_stays(spark):
    before, made = stored(spark.range(3), "before"), []
    gone = []

    def work():
        made.append(stored(before.selectExpr("id + 1 AS id"), "passing"))
        made.append(stored_alone(lambda: made[0].where("id > 1"), "inner"))
        gone.extend(folder(table) for table in made)
        return made[1].union(before)

    result = stored_alone(work, "result")
    assert sorted(r.id for r in result.collect()) == [0, 1, 2, 2, 3]
    assert before.count() == 3
    assert [os.path.exists(path) for path in gone] == [False, False]
