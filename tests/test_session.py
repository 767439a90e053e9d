"""Where intermediate tables go when no folder is set."""

import os
import random

import pytest

from burnlink.session import default_checkpoint_dir, reliable_checkpoint


def test_local_sessions_use_the_warehouse():
    first, second = (default_checkpoint_dir("local[4]", "/data/warehouse/") for _ in range(2))
    assert first.startswith("/data/warehouse/_checkpoints/") and first != second


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "k8s://https://host", "local-cluster[2,1,1024]"])
def test_a_cluster_has_to_name_a_shared_folder(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        default_checkpoint_dir(master, "/data/warehouse")


def test_intermediate_texts_take_little_space(spark, tmp_dir):
    """Invented words in random order: their letters repeat, but no long passages do."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(3000)]
    texts = spark.createDataFrame([(" ".join(rng.choices(words, k=200)),) for _ in range(300)], "text string").coalesce(1)
    texts.write.parquet(f"{tmp_dir}/plain", compression="snappy")
    size = lambda table: sum(os.path.getsize(f.removeprefix("file://")) for f in table.inputFiles())
    kept = reliable_checkpoint(spark)(texts)
    assert kept.count() == 300 and size(kept) < 0.8 * size(spark.read.parquet(f"{tmp_dir}/plain"))
