"""Log files restored from chunks that are cut anywhere."""

from __future__ import annotations

import random
import re

from footfall.plans.streams import scan_log_lines
from footfall.sources.log_chunks import CHUNKS


def test_lines_survive_any_cut(spark, tmp_path):
    # Made-up log files.
    rng = random.Random(3)
    rows, expected = [], []
    for name in ("a/1.log", "a/2.log", "b/1.log", "b/2.log", "empty"):
        text = "".join(rng.choice(["x", "yz ", "", " "]) + rng.choice(["\n", "\r\n", "\r", "\r\n\r\n"]) for _ in range(60))
        text = "" if name == "empty" else text + rng.choice(["", "last"])
        lines = re.split(r"\r\n|\r|\n", text)
        expected += lines[:-1] if lines[-1] == "" else lines
        cuts = sorted(rng.choices(range(len(text) + 1), k=25))
        rows += [(name, k * 3, text[i:j]) for k, (i, j) in enumerate(zip([0, *cuts], [*cuts, len(text)]))]
    spark.createDataFrame(rows + rows[:20], CHUNKS).repartition(3).write.parquet(str(tmp_path / "access_log_files.parquet"))
    assert sorted(r.line for r in scan_log_lines(spark, str(tmp_path)).collect()) == sorted(expected)
