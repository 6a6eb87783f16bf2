"""Property: response file names and landing keys follow a direct reading of the rule."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripyard.functions.naming import landing_key, response_file_name

piece = st.text(alphabet="ab_'\" /=?\n", max_size=6)
header = st.one_of(
    st.none(),
    piece,
    st.builds(lambda a, b, c: f"{a}filename={b}{c}", piece, piece, st.sampled_from(["", "; filename=x", "filename="])),
)
url = st.builds(lambda tail: f"https://h/p/{tail}", st.text(alphabet="ab_.?=", max_size=8))


def expected(url_text, cd):
    if cd is not None and "filename=" in cd:
        name = cd.split("filename=")[1].strip("\"'")
    else:
        name = url_text.rsplit("/", 1)[-1] or "downloaded_file"
    return name, name.split("_")[0] + "/" + name


@settings(max_examples=5, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(url, header), min_size=1, max_size=50))
def test_names_match_direct_reading(spark, rows):
    df = spark.createDataFrame(rows, "url string, cd string")
    got = df.select(response_file_name("url", "cd").alias("n")).select("n", landing_key("n").alias("k")).collect()
    assert [(r["n"], r["k"]) for r in got] == [expected(u, c) for u, c in rows]
