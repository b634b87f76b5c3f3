"""A harvest goes on with the rows that it has not logged, whatever it is called with."""

import sys

from pyspark import cloudpickle

from vellum.plans import manifests

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Server:
    """Answers every URL and notes each request in a file of its own; made up for the test."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, url, timeout):
        import uuid
        from pathlib import Path

        Path(self.folder, f"{url.rsplit('/', 1)[1]}-{uuid.uuid4().hex}").touch()
        return 200, b'{"sequences": []}'


def test_every_url_is_fetched_once(spark, tmp_path):
    asked, folder = tmp_path / "asked", str(tmp_path / "harvest")
    asked.mkdir()
    rows = [(f"w{i}", None if i % 3 else f"i{i}", f"https://example.org/{i % 25}") for i in range(30)]
    urls = spark.createDataFrame(rows, "id string, item_id string, url string")

    def run(part):
        log = manifests.harvest(spark, part, folder, Server(str(asked)), pause=0.0, batch_rows=8)
        return sorted(r["work_id"] for r in log.collect())

    first = urls.where("url < 'https://example.org/2'")
    assert run(first) == sorted(r["id"] for r in first.collect())
    rest = urls.join(first, "id", "left_anti")
    assert run(rest) == sorted(r["id"] for r in rest.collect())
    assert run(urls) == sorted(r[0] for r in rows)
    assert len(list(asked.iterdir())) == 25
    assert len([f for f in (tmp_path / "harvest" / "files").iterdir() if f.name.endswith(".json")]) == 30
