import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.plans import images as ip
from tests.support import assert_matches_sql, duck, scale_dir

EXACT = [
    (ip.image_path_labels, ip.IMAGE_PATH_LABELS_SQL, ["image_id"]),
    (ip.image_argmax_labels, ip.IMAGE_ARGMAX_LABELS_SQL, ["image_id"]),
    (ip.digit_cross_entropy, ip.DIGIT_CROSS_ENTROPY_SQL, ["split"]),
    (ip.image_normalise, ip.IMAGE_NORMALISE_SQL, ["image_id"]),
    (ip.image_one_hot_labels, ip.IMAGE_ONE_HOT_LABELS_SQL, ["image_id"]),
    (ip.image_split_tail, ip.IMAGE_SPLIT_TAIL_SQL, ["image_id"]),
    (ip.image_table_validation, ip.IMAGE_TABLE_VALIDATION_SQL, ["image_id"]),
    (ip.digit_batches, ip.DIGIT_BATCHES_SQL, ["image_id", "epoch"]),
]


@pytest.mark.parametrize("job,sql,keys", EXACT, ids=[j.__name__ for j, _, _ in EXACT])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_image_jobs_match_sql(spark, request, which, job, sql, keys):
    base = request.getfixturevalue(which)
    assert_matches_sql(job(spark, base), base, sql, keys)


def test_pool_matches_numpy(spark, sf001):
    got = {r.image_id: r for r in ip.image_pool(spark, sf001).collect()}
    src = duck(sf001).execute("select image_id, height, width, pixels from pixel_images "
                              "where dataset = 'digits' and len(pixels) = height * width").fetchall()
    assert len(got) == len(src)
    for iid, h, w, pix in src[:20]:
        a = np.asarray(pix).reshape(h, w)[: h // 2 * 2, : w // 2 * 2]
        pooled = a.reshape(h // 2, 2, w // 2, 2).max(axis=(1, 3)).ravel()
        assert np.allclose(got[iid].pixels, pooled)


def _made_up_image(spark, h, w, c):
    rng = np.random.default_rng(3)
    pix = rng.integers(0, 256, size=h * w * c).astype(float).tolist()
    return spark.createDataFrame([(1, "scans", h, w, c, pix)],
                                 "image_id long, dataset string, height int, width int, channels int, "
                                 "pixels array<float>"), np.asarray(pix).reshape(h, w, c)


def test_augment_angles_in_range(spark, sf001):
    out = ip.scan_augment(spark, sf001).select("angle", "height", "width", "channels", F.size("pixels").alias("n"))
    rows = out.collect()
    assert rows and all(-15 <= r.angle <= 15 and r.n == r.height * r.width * r.channels for r in rows)


def test_digit_softmax_quality(spark):
    base = scale_dir("sf0.1")
    pred = ip.digit_softmax(spark, base).join(ip.images(spark, base).select("image_id", "label"), "image_id")
    acc = pred.agg(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0]
    assert acc >= 0.8


def test_learning_curve_rows(spark, sf001):
    rows = ip.mlp_learning_curve(spark, sf001, epochs=2, iters_per_epoch=5).collect()
    assert {(r.epoch, r.role) for r in rows} == {(1, "train"), (1, "validation"), (2, "train"), (2, "validation")}


def test_image_classifiers_reach_their_floors(spark):
    rows = ip.image_classifier_eval(spark, scale_dir("sf0.1")).collect()
    accuracy = {(r.dataset, r.split): r.accuracy for r in rows}
    assert accuracy["digits", "test"] >= 0.8 and accuracy["objects", "test"] >= 0.5


def test_scan_head_on_held_out_scans(spark):
    base = scale_dir("sf0.1")
    truth = ip.labelled_images(ip.images(spark, base)).where("dataset = 'scans' and valid and split = 'test'")
    found = ip.scan_image_head(spark, base).join(truth.select("image_id", "label_final"), "image_id")
    assert found.agg(F.avg((F.col("predicted") == F.col("label_final")).cast("double"))).first()[0] >= 0.75


def test_one_far_off_id_leaves_the_others_spread(spark):
    from tessera.operators.sampling import split_tail
    df = spark.range(5000).union(spark.createDataFrame([(10 ** 15,)], "id long")).withColumn("g", F.lit("x"))
    roles = split_tail(df, "id", ["g"], 0.1)
    tail = [r.id for r in roles.where("role = 'validation'").collect()]
    assert sorted(tail) == [*range(4500, 5000), 10 ** 15]
