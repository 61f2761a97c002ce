import subprocess
import sys


def test_catalog_lists_every_query():
    from adledger.catalog import QUERIES

    assert len(QUERIES) >= 75
    out = subprocess.run([sys.executable, "-m", "adledger", "--list"], capture_output=True, text=True, check=True)
    assert out.stdout.split() == sorted(QUERIES)
