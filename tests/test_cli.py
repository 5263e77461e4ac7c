import os
import subprocess
import sys

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_cli_lists_every_job():
    out = subprocess.run([sys.executable, "-m", "trustgraph", "--list"], cwd=REPO,
                         capture_output=True, text=True, timeout=120, check=True).stdout.split()
    for job in ("genre_ranking", "rev2_fraud_report", "parse_review_feed", "stream_rating_graph",
                "merge_reviews_into_graph", "parse_edge_lines"):
        assert job in out
    assert not any(name.startswith("_") for name in out)


def test_cli_runs_a_job(data_dir):
    base = os.path.join(data_dir, "sf0.001")
    run = subprocess.run([sys.executable, "-m", "trustgraph", "most_frequent_tag", base,
                          "--master", "local[2]", "--show", "1"], cwd=REPO,
                         capture_output=True, text=True, timeout=300, check=True)
    assert "|tag" in run.stdout
