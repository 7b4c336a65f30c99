"""File readers produce the same tables the operators read."""

from __future__ import annotations


from maskloop.operators import corpus as co
from maskloop.sources.files import list_objects, read_manifest_files
from maskloop.sources.tables import Tables


def test_object_folder_reads_like_the_object_table(spark, sf001, tmp_path):
    everything = Tables(spark, sf001).objects
    objects = everything.where("length > 0").collect()
    root = tmp_path / "store"
    for r in objects:
        target = root / r.path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(bytes(r.content))
    listed = list_objects(spark, str(root))
    got = sorted((r.path, r.stem, r.ext, r.length) for r in listed.collect())
    assert got == sorted((r.path, r.stem, r.ext, r.length) for r in objects)
    pairs_files = sorted(map(tuple, co.pair_by_stem(listed).collect()))
    pairs_table = sorted(map(tuple, co.pair_by_stem(everything.where("length > 0")).collect()))
    assert pairs_files == pairs_table
    assert "content" not in list_objects(spark, str(root), with_content=False).columns


def test_manifest_files(spark, tmp_path):
    train = tmp_path / "train.csv"
    train.write_text("image_path,annotation_uri\ns3://b/a.jpg,s3://b/a.json\n")
    subset = tmp_path / "small.csv"
    subset.write_text("jpg,ann_idx\n/x/b.jpg,2\n")
    df = read_manifest_files(spark, {"train": str(train), "eval_small_object": str(subset)})
    assert sorted(map(tuple, df.collect())) == [
        ("eval_small_object", "/x/b.jpg", None, 2), ("train", "s3://b/a.jpg", "s3://b/a.json", None)]
