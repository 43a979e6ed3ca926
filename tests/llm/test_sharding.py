import random

from fleetlens.llm import sharding as s
from tests.llm.corpus import CLASHING, documents, sentence


def brute_force(sizes, limit, bits=""):
    """Split every oversized bucket on its next bit."""
    if sum(n for _, n in sizes) <= limit or len({h for h, _ in sizes}) == 1:
        return {h: bits for h, _ in sizes}
    return {h: shard for bit in "01" for h, shard in brute_force(
        [x for x in sizes if x[0][len(bits)] == bit], limit, bits + bit).items()}


def test_shards_equal_bit_by_bit_splitting(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(s, "SPARE_BITS", 1)  # makes a second pass necessary
    rng = random.Random(2)
    texts = [(i, sentence(rng, rng.randrange(1, 80))) for i in range(300)] + [(300, None), (301, ""), (302, "x" * 9000), (3, "again")]
    docs = documents(spark, texts, CLASHING)
    rows = s.sharded(docs, 2000).collect()
    hashes = {r.row.doc_id: f"{r.hash % 2**64:064b}" for r in s.hashed(docs).collect()}
    want = brute_force([(hashes[i], len((t or "").encode())) for i, t in texts], 2000)
    assert len(rows) == len(texts)
    assert all(r.shard_id == want[hashes[r.row.doc_id]] and r.depth == len(r.shard_id) for r in rows)
    s.write_shards(docs, str(tmp_path / "shards"), 2000)
    folders = list((tmp_path / "shards").glob("shard=*"))
    assert len(folders) == len(set(want.values())) and all(len(list(f.glob("*.parquet"))) == 1 for f in folders)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(r.doc_id for r in back.collect()) == sorted(i for i, _ in texts)


def test_empty_table(spark):
    assert s.shard_report(documents(spark, [(1, "a")]).limit(0)).count() == 0
