from pyspark.sql import functions as F

from loglens.operators import text


def lines(spark, values, file="f"):
    return spark.createDataFrame([(i + 1, file, v) for i, v in enumerate(values)],
                                 "line_id bigint, file string, value string")


def test_word_count_and_positions(spark):
    df = lines(spark, ["a b a", " a  b  ", "", "  "])
    assert [tuple(r) for r in text.word_count(df).collect()] == [("", 3), ("a", 3), ("b", 2)]
    toks = [(r.line_id, r.pos, r.word) for r in text.tokenize_lines(df).orderBy("line_id", "pos").collect()]
    assert toks[3:] == [(2, 0, ""), (2, 1, "a"), (2, 2, ""), (2, 3, "b"), (3, 0, "")]
    assert text.vocabulary_size(df).first().n_words == 3


def test_top_words_per_group_ties(spark):
    df = lines(spark, ["b a c", "c b"], "f1").union(lines(spark, ["z"], "f2"))
    got = [(r.file, r.word, r.rk) for r in text.top_words_per_group(df, "file", 2).orderBy("file", "rk").collect()]
    assert got == [("f1", "b", 1), ("f1", "c", 2), ("f2", "z", 1)]


def test_approx_vocabulary_within_five_percent(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/text_lines.parquet")
    exact = text.vocabulary_size(df).first().n_words
    for parts in (1, 7):
        approx = text.vocabulary_size_approx(df.repartition(parts)).first().n_words_approx
        assert abs(approx - exact) <= 0.05 * exact


def test_counts_do_not_depend_on_partitioning(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/text_lines.parquet")
    a = {tuple(r) for r in text.word_count(df).collect()}
    b = {tuple(r) for r in text.word_count(df.repartition(13, F.col("line_id"))).collect()}
    assert a == b
