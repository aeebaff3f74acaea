"""Image table jobs: labels from paths, validation and quarantine, scaling,
pooling, one-hot labels, splits and batches, resizing and augmentation of
scans, filter-bank features, and classifiers trained on pixels.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.hashing import hash_sql
from tessera.functions.text import parent_folder
from tessera.operators import images as im
from tessera.operators import metrics, models
from tessera.operators.features import one_hot
from tessera.operators.sampling import assign_batches, split_tail
from tessera.plans.common import load, persist_table
from tessera.session import fresh_subdir

KEY = "image_id"
SEED = 42
CLASSES = 10


def images(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "pixel_images")


def valid(df: DataFrame) -> DataFrame:
    return df.where(im.full_pixel_count() & im.pixels_in_range())


def image_path_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return images(spark, base_dir).select(KEY, parent_folder(F.col("path")).alias("folder"))


def image_argmax_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position of the largest of ten horizontal band sums, per valid digit image."""
    digits = valid(images(spark, base_dir).where(F.col("dataset") == "digits"))
    return digits.select(KEY, im.argmax_position(im.band_sums()).alias("predicted"))


def digit_cross_entropy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean cross-entropy of softmax(band sums / 1000) against the digit label, per split."""
    digits = valid(images(spark, base_dir).where((F.col("dataset") == "digits") & F.col("label").isNotNull()))
    logits = F.transform(im.band_sums(), lambda s: s / 1000.0)
    loss = metrics.cross_entropy_from_logits(logits, F.col("label"))
    return digits.groupBy("split").agg(F.count(F.lit(1)).alias("images"), F.avg(loss).alias("loss"))


def image_normalise(spark: SparkSession, base_dir: str) -> DataFrame:
    return valid(images(spark, base_dir)).select(KEY, im.scaled_pixels().alias("features"), "label")


def image_pool(spark: SparkSession, base_dir: str) -> DataFrame:
    digits = valid(images(spark, base_dir).where(F.col("dataset") == "digits"))
    pooled = digits.withColumn("_pooled", im.max_pool_2x2())
    return pooled.select(KEY, F.floor(F.col("height") / 2).cast("int").alias("height"),
                         F.floor(F.col("width") / 2).cast("int").alias("width"),
                         F.col("_pooled").alias("pixels"))


def image_one_hot_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    df = images(spark, base_dir).where(F.col("dataset").isin("digits", "objects") & F.col("label").isNotNull())
    return df.select(KEY, one_hot(F.col("label"), CLASSES).alias("onehot"))


def image_split_tail(spark: SparkSession, base_dir: str, fraction: float = 0.2) -> DataFrame:
    """The last fifth of each data set's training images, by id, become validation."""
    df = images(spark, base_dir).select(KEY, "dataset", "split")
    train = split_tail(df.where(F.col("split") == "train"), KEY, ["dataset"], fraction)
    test = df.where(F.col("split") != "train").withColumn("role", F.col("split"))
    return train.select(KEY, "role").unionByName(test.select(KEY, "role"))


def labelled_images(df: DataFrame) -> DataFrame:
    """Adds label_final (the label, else the yes/no folder as 1/0), valid and reason."""
    folder = parent_folder(F.col("path"))
    label_final = F.coalesce(F.col("label"), F.when(folder == "yes", F.lit(1)).when(folder == "no", F.lit(0))
                             .cast("bigint"))
    reason = (F.when(~im.full_pixel_count(), F.lit("pixel_count"))
              .when(~F.coalesce(im.pixels_in_range(), F.lit(False)), F.lit("pixel_range"))
              .when(label_final.isNull(), F.lit("label")))
    return df.withColumn("label_final", label_final).withColumn("reason", reason) \
        .withColumn("valid", F.col("reason").isNull())


def image_table_validation(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check each image; write valid rows and quarantined rows to separate tables."""
    checked = labelled_images(images(spark, base_dir))
    out_dir = out_dir or fresh_subdir(spark, "image_validation")
    persist_table(checked.where("valid"), "valid", out_dir + "/valid")
    persist_table(checked.where(~F.col("valid")), "quarantine", out_dir + "/quarantine")
    return checked.select(KEY, "dataset", "split", "label_final", "valid", "reason")


def digit_batches(spark: SparkSession, base_dir: str, size: int = 100, epochs: int = 5,
                  seed: int = SEED) -> DataFrame:
    """Shuffled batch numbers per epoch for training digits; test digits in id order (epoch 0)."""
    digits = images(spark, base_dir).where(F.col("dataset") == "digits").select(KEY, "split")
    train = assign_batches(digits.where(F.col("split") == "train"), KEY, size, epochs, seed, shuffle=True)
    test = assign_batches(digits.where(F.col("split") != "train"), KEY, size, 1, seed, shuffle=False)
    return train.select(KEY, "epoch", "batch").unionByName(test.select(KEY, "epoch", "batch"))


def scan_resize(spark: SparkSession, base_dir: str, size: int = 224) -> DataFrame:
    scans = valid(images(spark, base_dir).where(F.col("dataset") == "scans"))
    return im.resize_images(scans, size)


def scan_augment(spark: SparkSession, base_dir: str, copies: int = 2, degrees: float = 15.0,
                 seed: int = SEED) -> DataFrame:
    """Rotated copies of each valid training scan, edges filled from the nearest pixel."""
    scans = valid(images(spark, base_dir).where((F.col("dataset") == "scans") & (F.col("split") == "train")))
    return im.augment_rotations(scans, copies, degrees, seed)


def image_filter_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and max ReLU responses of a fixed 3 x 3 filter bank for every valid image."""
    return im.filter_bank_features(valid(images(spark, base_dir)))


# ---------------------------------------------------------------- classifiers on pixels

def pixel_frame(df: DataFrame, *more: str) -> DataFrame:
    return df.select(KEY, "split", *more, F.col("label").cast("double").alias("label"),
                     array_to_vector(im.scaled_pixels()).alias("features"))


def softmax_model(reg: float = 1e-3, iters: int = 100) -> LogisticRegression:
    """Linear softmax classifier (no hidden layer) under cross-entropy."""
    return LogisticRegression(family="multinomial", regParam=reg, elasticNetParam=0.0, maxIter=iters,
                              standardization=False)


def _fit_pixels(df: DataFrame):
    train = pixel_frame(df.where(F.col("split") == "train"))
    n = train.count()
    train = models.right_size(train, n, KEY, rows_per_partition=20_000).cache()
    model = softmax_model().fit(train)
    train.unpersist()
    return model


def digit_softmax(spark: SparkSession, base_dir: str) -> DataFrame:
    digits = valid(images(spark, base_dir).where((F.col("dataset") == "digits") & F.col("label").isNotNull()))
    model = _fit_pixels(digits)
    test = pixel_frame(digits.where(F.col("split") == "test"))
    return model.transform(test).select(KEY, F.col("prediction").cast("int").alias("predicted"))


def image_classifier_eval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per data set, a softmax classifier on scaled pixels; accuracy on train and test."""
    results = None
    for name in ["digits", "objects"]:
        df = valid(images(spark, base_dir).where((F.col("dataset") == name) & F.col("label").isNotNull()))
        model = _fit_pixels(df)
        scored = model.transform(pixel_frame(df))
        acc = metrics.accuracy(scored, "label", "prediction", ["split"]) \
            .select(F.lit(name).alias("dataset"), "split", F.col("rows").alias("images"), "accuracy")
        part = spark.createDataFrame(acc.collect(), "dataset string, split string, images bigint, accuracy double")
        results = part if results is None else results.unionByName(part)
    return results


def scan_features(spark: SparkSession, base_dir: str, size: int = 32, window: int = 4) -> DataFrame:
    """Valid, labelled scans resized to size x size and mean-pooled, with the folder label."""
    scans = labelled_images(images(spark, base_dir).where(F.col("dataset") == "scans")).where("valid")
    resized = im.resize_images(scans, size).join(scans.select(KEY, "split", "label_final"), KEY)
    return resized.select(KEY, "split", F.col("label_final").cast("double").alias("label"),
                          array_to_vector(F.transform(im.mean_pool(size, window), lambda p: p / 255.0))
                          .alias("features"))


def scan_image_head(spark: SparkSession, base_dir: str, hidden: int = 64) -> DataFrame:
    """Dense head (pooled features -> hidden -> 2) trained on training scans; prediction per scan."""
    feats = scan_features(spark, base_dir).cache()
    dims = (32 // 4) ** 2 * 3
    train = feats.where(F.col("split") == "train")
    model = models.mlp([dims, hidden, 2], max_iter=200).fit(models.right_size(train, train.count(), KEY))
    out = model.transform(feats).select(KEY, F.col("prediction").cast("int").alias("predicted"))
    return out


def mlp_learning_curve(spark: SparkSession, base_dir: str, epochs: int = 5, iters_per_epoch: int = 10,
                       hidden: int = 32) -> DataFrame:
    """Loss and accuracy per epoch on training and validation digits.

    The last fifth of training digits (by id) is validation.  Each epoch
    continues from the previous weights for a fixed number of optimiser
    iterations, then both parts are scored.
    """
    digits = valid(images(spark, base_dir).where((F.col("dataset") == "digits") & F.col("label").isNotNull()
                                                 & (F.col("split") == "train")))
    roles = split_tail(digits.select(KEY, "dataset", "split", "label", "pixels", "height", "width", "channels"),
                       KEY, ["dataset"], 0.2)
    frame = pixel_frame(roles, "role")
    frame = models.right_size(frame, frame.count(), KEY, rows_per_partition=20_000).cache()
    train = frame.where(F.col("role") == "train")
    layers = [28 * 28, hidden, CLASSES]
    weights = None
    rows = []
    for epoch in range(1, epochs + 1):
        est = models.mlp(layers, max_iter=iters_per_epoch, solver="l-bfgs")
        if weights is not None:
            est.setInitialWeights(weights)
        model = est.fit(train)
        weights = model.weights
        scored = model.transform(frame).withColumn("p", vector_to_array("probability"))
        p_true = F.greatest(F.element_at("p", (F.col("label") + 1).cast("int")), F.lit(1e-15))
        stats = scored.groupBy("role").agg(F.count(F.lit(1)).alias("images"), F.avg(-F.ln(p_true)).alias("loss"),
                                           F.avg((F.col("prediction") == F.col("label")).cast("double"))
                                           .alias("accuracy")).collect()
        rows += [(epoch, r.role, r.images, float(r.loss), float(r.accuracy)) for r in stats]
    frame.unpersist()
    return spark.createDataFrame(rows, "epoch int, role string, images bigint, loss double, accuracy double")


# ---------------------------------------------------------------- oracle SQL

_VALID = "len(pixels) = height * width * channels"
_BANDS = "[" + ", ".join(
    f"coalesce(list_sum(list_slice(CAST(pixels AS DOUBLE[]), (({b} * height + 9) // 10) * width * channels + 1, "
    f"((({b} + 1) * height + 9) // 10) * width * channels)), 0.0)" for b in range(10)) + "]"

IMAGE_PATH_LABELS_SQL = """
SELECT image_id, CASE WHEN len(string_split(path, '/')) >= 2 THEN string_split(path, '/')[-2] END AS folder
FROM pixel_images
"""

IMAGE_ARGMAX_LABELS_SQL = f"""
SELECT image_id, CAST(list_position(s, list_max(s)) - 1 AS INTEGER) AS predicted
FROM (SELECT image_id, {_BANDS} AS s FROM pixel_images WHERE dataset = 'digits' AND {_VALID})
"""

DIGIT_CROSS_ENTROPY_SQL = f"""
WITH l AS (SELECT split, label, list_transform({_BANDS}, lambda s: s / 1000.0) AS z FROM pixel_images
           WHERE dataset = 'digits' AND label IS NOT NULL AND {_VALID}),
e AS (SELECT split, label, z, list_max(z) AS m FROM l),
x AS (SELECT split, m + ln(list_sum(list_transform(z, lambda v: exp(v - m)))) - z[label + 1] AS nll FROM e)
SELECT split, count(*) AS images, avg(least(nll, -ln(1e-15))) AS loss FROM x GROUP BY split
"""

IMAGE_NORMALISE_SQL = f"""
SELECT image_id, list_transform(pixels, lambda p: CAST(p AS DOUBLE) / 255.0) AS features, label
FROM pixel_images WHERE {_VALID}
"""

IMAGE_ONE_HOT_LABELS_SQL = """
SELECT image_id, list_transform(range(0, 10), lambda i: CAST(i = label AS INTEGER)) AS onehot
FROM pixel_images WHERE dataset IN ('digits', 'objects') AND label IS NOT NULL
"""

IMAGE_SPLIT_TAIL_SQL = """
WITH t AS (SELECT image_id, dataset, row_number() OVER (PARTITION BY dataset ORDER BY image_id DESC) AS back,
                  count(*) OVER (PARTITION BY dataset) AS n FROM pixel_images WHERE split = 'train')
SELECT image_id, CASE WHEN back <= ceil(round(0.2 * n, 9)) THEN 'validation' ELSE 'train' END AS role FROM t
UNION ALL
SELECT image_id, split FROM pixel_images WHERE split <> 'train'
"""

IMAGE_TABLE_VALIDATION_SQL = """
WITH f AS (SELECT *, CASE WHEN len(string_split(path, '/')) >= 2 THEN string_split(path, '/')[-2] END AS folder
           FROM pixel_images),
l AS (SELECT *, coalesce(label, CASE folder WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END)::BIGINT AS label_final,
             coalesce(list_bool_and(list_transform(pixels, lambda p: coalesce(p >= 0 AND p <= 255, false))), true)
               AS in_range FROM f),
r AS (SELECT *, CASE WHEN len(pixels) <> height * width * channels THEN 'pixel_count'
                     WHEN NOT in_range THEN 'pixel_range' WHEN label_final IS NULL THEN 'label' END AS reason FROM l)
SELECT image_id, dataset, split, label_final, reason IS NULL AS valid, reason FROM r
"""

DIGIT_BATCHES_SQL = f"""
WITH d AS (SELECT image_id, split FROM pixel_images WHERE dataset = 'digits'),
tr AS (SELECT d.image_id, CAST(e.range AS INTEGER) AS epoch,
              {hash_sql(SEED, "e.range || ':' || d.image_id")} AS h
       FROM d, range(1, 6) e WHERE d.split = 'train'),
a AS (SELECT image_id, epoch, (row_number() OVER (PARTITION BY epoch ORDER BY h, image_id) - 1) // 100 AS batch
      FROM tr),
b AS (SELECT image_id, 0 AS epoch, (row_number() OVER (ORDER BY image_id) - 1) // 100 AS batch
      FROM d WHERE split <> 'train')
SELECT image_id, epoch, batch::BIGINT AS batch FROM a
UNION ALL SELECT image_id, epoch, batch::BIGINT FROM b
"""

# Jobs of this module, in the order a reader meets them.
JOBS = ["image_path_labels", "image_argmax_labels", "digit_cross_entropy", "image_normalise", "image_pool",
        "image_one_hot_labels", "image_split_tail", "image_table_validation", "digit_batches", "scan_resize",
        "scan_augment", "image_filter_features", "digit_softmax", "image_classifier_eval", "scan_image_head",
        "mlp_learning_curve"]
