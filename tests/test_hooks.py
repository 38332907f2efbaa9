"""User hooks, summaries and field naming on small rows built here."""

from pyspark.sql import functions as F

from feedyard.functions.hooks import filter_with_resource, flat_map_rows, map_column
from feedyard.functions.text import mentions_word
from feedyard.operators.summary import field_summary
from feedyard.plans import words
from feedyard.schemas import rename_profile_fields
from tests.conftest import data_dir


def _python_nodes(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("EvalPython") + plan.count("MapInPandas") + plan.count("PythonUDF")


def test_hooks_run_user_python(spark):
    df = spark.createDataFrame([(1, "Hello World"), (2, None), (3, "a b  c")], "k int, t string")
    upper = map_column(str.upper)
    assert [r[0] for r in df.orderBy("k").select(upper("t")).collect()] == \
        ["HELLO WORLD", None, "A B  C"]
    split = flat_map_rows(df.where("t IS NOT NULL"),
                          lambda row: [(row["k"], w) for w in row["t"].split()], "k int, w string")
    assert sorted(map(tuple, split.collect())) == [(1, "Hello"), (1, "World"), (3, "a"),
                                                    (3, "b"), (3, "c")]
    loads = []
    keep = filter_with_resource(lambda: loads.append(1) or {"b", "c"}, lambda res, v: v in res)
    kept = split.where(keep(F.col("w")))
    assert sorted(r["w"] for r in kept.collect()) == ["b", "c"]
    assert _python_nodes(kept) > 0


def test_built_in_word_count_has_no_python(spark):
    assert _python_nodes(words.word_count_batch(spark, data_dir("sf0.001"))) == 0


def test_field_summary_and_renaming(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("b", 5), (None, 2)], "f string, m int")
    got = {r["f"]: tuple(r)[1:] for r in field_summary(df, "f", "m").collect()}
    assert got == {"a": (2, 1, 1, 1, 1, 1.0), "b": (1, 1, 5, 5, 5, 5.0), None: (1, 1, 2, 2, 2, 2.0)}
    spaced = spark.createDataFrame([(1, "l", None, "u", 1, 2, 3, 4)],
                                   "`ID` bigint, `Login` string, `Name` string, `HTML URL` string, "
                                   "`Public Repos` int, `Public Gists` int, `Followers` int, "
                                   "`Following` int")
    assert rename_profile_fields(spaced, "spaced", "warehouse").columns == [
        "id", "login", "name", "html_url", "public_repos", "public_gists", "num_followers",
        "num_following"]


def test_keyword_search(spark):
    df = spark.createDataFrame([("Jazz night",), ("jazzy",), ("#JAZZ!",), ("a+b jazz",)], "t string")
    got = [r[0] for r in df.select(mentions_word(F.col("t"), "jazz")).collect()]
    assert got == [True, False, True, True]
    assert df.select(mentions_word(F.col("t"), "a+b")).first()[0] is False
    assert [r[0] for r in df.select(mentions_word(F.col("t"), "a+b")).collect()][3] is True
