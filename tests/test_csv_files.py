"""Export CSV folders read with Spark's CSV reader agree with the line-based path."""

import os

from pedalcube.plans import pipeline
from pedalcube.sources.tables import read_table


def write_export_files(lines, folder):
    """Write feed lines back out as one text file per export file."""
    os.makedirs(folder)
    by_file = {}
    for r in lines.orderBy("file_name", "line_no").collect():
        by_file.setdefault(r.file_name, []).append(r.line)
    for name, rows in by_file.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(rows) + "\n")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_pipeline_from_csv_folder_is_rerunnable(spark, data_dir, scratch_dir):
    lines = read_table(spark, f"{data_dir}/sf0.001", "feed_lines")
    folder = f"{scratch_dir}/exports"
    write_export_files(lines, folder)
    out = f"{scratch_dir}/run"
    first = rows(pipeline.run_pipeline_from_csv(spark, folder, out))
    again = rows(pipeline.run_pipeline_from_csv(spark, folder, out))
    from_lines = {r[0]: r[2] for r in rows(pipeline.run_pipeline(spark, lines, f"{scratch_dir}/run2"))}
    assert first == again
    counts = {r[0]: r[2] for r in first}
    assert counts == from_lines
    assert counts["trip_facts"] > 0 and len(counts) == 11
