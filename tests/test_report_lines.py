"""The sentences of a traffic report, word for word."""

from roadpulse.plans.reports import report_lines

# Made-up answers, each with its sentence.
ANSWERS = [
    ("recent", "emptiest_link", "A", 3.0, "In the last two minutes, the link with the fewest samples was A with 3 samples."),
    ("overall", "busiest_link", "B", 1e6, "Overall, the link with the most samples was B with 1000000 samples."),
    ("overall", "fastest_link", "C", 49.5, "Overall, the link with the highest mean speed was C at a mean speed of 49.5."),
    ("recent", "slowest_link", None, 0.25, "In the last two minutes, the moving link with the lowest mean speed was (unnamed) at a mean speed of 0.25."),
    ("overall", "longest_route", "7", 800.0, "Overall, the vehicle with the longest route was 7 covering a distance of 800.0."),
    ("today", "shortest_route", "9", None, "In period today, the vehicle with the shortest route was 9 covering a distance of unknown."),
]


def test_sentences(spark):
    report = spark.createDataFrame([row[:4] for row in ANSWERS], "period string, question string, subject string, value double")
    assert [row["line"] for row in report_lines(report).collect()] == [row[4] for row in ANSWERS]
