"""Jobs that shuffle and batch examples, train, save, reload and test the model."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.functions.stats import pearson as pearson_agg
from pairscore.ml.encoder import hashed_embedding_predictor, score_with_encoder as _encode
from pairscore.ml.model import LEXICAL, MEANPOOL, PairRegressor, feature_columns, linear
from pairscore.ml.small_batches import train_small_batches
from pairscore.ml.training import AdamW, AdamWState, fit_full_batch, fit_together, gradient_and_loss
from pairscore.operators import metrics as M
from pairscore.operators import tokens as T
from pairscore.operators.augment import augment_eda
from pairscore.operators.batching import assign_batches as _assign, epoch_batches, shuffle_epochs, write_batch_layout
from pairscore.operators.validation import find_invalid
from pairscore.plans.common import LABELLED, evaluable_dev, raw_splits, split_examples
from pairscore.session import work_path
from pairscore.sources.tables import read_table

SEED = 42
FULL_BATCH_STEPS = 40
FULL_BATCH_LR = 0.1
# Up to so many batches in an epoch count as few and large.
LARGE_BATCHES = 16


def _content_key(df: DataFrame) -> DataFrame:
    return df.withColumn("_rk", F.md5(F.to_json(F.struct("id", "sentence_1", "sentence_2", "label"))))


def shuffle_epoch(spark: SparkSession, data_dir: str, seed: int = SEED, epochs=(1, 2)) -> DataFrame:
    """Training examples in a fresh seeded order per epoch, row_idx 0 … n−1."""
    ex = split_examples(spark, data_dir, "train", keep_source=False).select("id", "sentence_1", "sentence_2", "label")
    return shuffle_epochs(ex, seed, epochs).select("epoch", "row_idx", "id", "sentence_1", "sentence_2", "label")


def assign_batches(spark: SparkSession, data_dir: str, batch_size: int = 16) -> DataFrame:
    """Evaluable dev rows in id order cut into batches of 16; the last batch keeps the rest."""
    dev = evaluable_dev(spark, data_dir).select("id")
    return _assign(dev, ["id"], batch_size).select("id", "row_idx", "batch_id", "batch_rows")


def epoch_batch_plan(spark: SparkSession, data_dir: str, seed: int = SEED, epochs=(1, 2, 3),
                     batch_size: int = 16) -> DataFrame:
    """Three shuffled epochs in batches of 16, written so a step reads only its batch."""
    ex = split_examples(spark, data_dir, "train", keep_source=False).select("id", "sentence_1", "sentence_2", "label")
    layout = epoch_batches(ex, seed, epochs, batch_size)
    path = work_path(spark, "epoch_batch_plan", unique=True)
    write_batch_layout(layout.drop("batch_rows"), path)
    return (spark.read.parquet(path).groupBy("epoch", "batch_id").agg(F.count(F.lit(1)).cast("int").alias("rows"))
            .select(F.col("epoch").cast("int").alias("epoch"), "batch_id", "rows"))


def _train_features(spark: SparkSession, data_dir: str, features=LEXICAL, examples: DataFrame | None = None):
    ex = examples if examples is not None else split_examples(spark, data_dir, "train", keep_source=False)
    ex = _content_key(ex.select("id", "sentence_1", "sentence_2", "label"))
    vocab = vectors = None
    if MEANPOOL in features:
        vocab, vectors = read_table(spark, data_dir, "vocab"), read_table(spark, data_dir, "token_vectors")
    feats = feature_columns(ex, features, vocab, vectors, key=["_rk"]).select("_rk", "label", "_x")
    return feats, vocab, vectors


def _dev_features(spark: SparkSession, data_dir: str, features, vocab, vectors) -> DataFrame:
    dev = evaluable_dev(spark, data_dir)
    return feature_columns(dev, features, vocab, vectors, key=["id"]).select("id", "label", "_x")


def _validate(dev_feats: DataFrame, weights) -> tuple[float, float]:
    p = linear(weights)
    r = dev_feats.agg(F.avg(F.abs(p - F.col("label"))).alias("l1"), pearson_agg(p, F.col("label")).alias("r")).first()
    return r["l1"], r["r"]


def fit_linear(spark: SparkSession, data_dir: str | None = None, features=LEXICAL, steps: int = FULL_BATCH_STEPS,
               opt: AdamW | None = None, examples: DataFrame | None = None):
    """Full-batch AdamW fit on ``examples``, by default the folder's training examples; returns (model, history)."""
    opt = opt or AdamW(lr=FULL_BATCH_LR)
    feats, vocab, vectors = _train_features(spark, data_dir, features, examples)
    feats = feats.persist()
    try:
        w, history = fit_full_batch(feats, len(features), steps, opt)
    finally:
        feats.unpersist()
    settings = {**opt.settings(), "steps": steps, "batch": "full"}
    return PairRegressor(tuple(features), tuple(w), settings, vocab, vectors), history


def fit_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """40 full-batch AdamW steps (lr 0.1) of the linear regressor on the five lexical inputs."""
    _, history = fit_linear(spark, data_dir)
    rows = [(h["step"], h["l1"], *[float(x) for x in h["weights"]]) for h in history]
    return spark.createDataFrame(rows, "step int, l1 double, w_bias double, w_word_jaccard double, "
                                       "w_bigram_jaccard double, w_containment double, w_length_ratio double")


def train_similarity(spark: SparkSession, data_dir: str, out_dir: str, features=LEXICAL,
                     examples: DataFrame | None = None, epochs: int = 10, batch_size: int | None = None,
                     steps_per_epoch: int = 4, opt: AdamW | None = None, seed: int = SEED,
                     lr: float = 0.2, decay_to: float = 0.05):
    """Mini-batch AdamW training with per-epoch validation; saves metrics and the model.

    Each epoch visits every example once in a fresh seeded order. The batch
    size defaults to a quarter of the examples: every step is a Spark job,
    so a handful of large steps per epoch keeps the job count independent
    of the data size. The rate decays linearly from ``lr`` to
    ``lr · decay_to`` so the last epochs settle instead of oscillating
    around the L1 optimum. Returns (model, metrics, training row count).
    """
    feats, vocab, vectors = _train_features(spark, data_dir, features, examples)
    feats = feats.persist()
    n = feats.count()
    if n == 0:
        feats.unpersist()
        raise ValueError("no training examples")
    bs = batch_size or max(1, math.ceil(n / steps_per_epoch))
    n_batches = math.ceil(n / bs)
    opt = opt or AdamW(lr=lr, decay_to=decay_to, total_steps=epochs * n_batches)
    large = n_batches <= LARGE_BATCHES
    layout = epoch_batches(feats, seed, range(1, epochs + 1), bs, content=("_rk",), numbered=not large)
    write_batch_layout(layout.select("epoch", "batch_id", "label", "_x"), f"{out_dir}/layout", large)
    laid = spark.read.parquet(f"{out_dir}/layout")
    dev = _dev_features(spark, data_dir, features, vocab, vectors)
    # Training loss and dev metrics of an epoch come from one aggregation.
    scoring = (feats.select(F.lit("train").alias("_set"), "label", "_x")
               .unionByName(dev.select(F.lit("dev").alias("_set"), "label", "_x"))).persist()
    state = AdamWState(len(features), opt)
    metrics = []
    try:
        for epoch in range(1, epochs + 1):
            for b in range(n_batches):
                rows = laid.filter((F.col("epoch") == epoch) & (F.col("batch_id") == b))
                g, _, _ = gradient_and_loss(rows, state.w, len(features))
                state.step(g)
            p = linear(state.w)
            got = {r["_set"]: r for r in scoring.groupBy("_set").agg(
                F.avg(F.abs(p - F.col("label"))).alias("l1"), pearson_agg(p, F.col("label")).alias("r")).collect()}
            dev_row = got.get("dev")
            metrics.append((epoch, got["train"]["l1"], dev_row["l1"] if dev_row else None,
                            dev_row["r"] if dev_row else None))
    finally:
        feats.unpersist()
        scoring.unpersist()
    settings = {**opt.settings(), "epochs": epochs, "batch_size": bs, "seed": seed}
    model = PairRegressor(tuple(features), tuple(state.w), settings, vocab, vectors)
    model.save(spark, f"{out_dir}/model")
    spark.createDataFrame(metrics, "epoch int, train_loss double, val_loss double, val_pearson double") \
        .coalesce(1).write.mode("errorifexists").parquet(f"{out_dir}/metrics")
    return model, spark.read.parquet(f"{out_dir}/metrics"), n


def train_similarity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-epoch train loss, dev loss and dev Pearson of the trained, saved model.

    Labelled rows that cannot be used go to ``quarantine`` in the work folder, with the reason.
    """
    out = work_path(spark, "train_similarity_model", unique=True)
    find_invalid(raw_splits(spark, data_dir, LABELLED)).write.parquet(f"{out}/quarantine")
    _, metrics, _ = train_similarity(spark, data_dir, out)
    return metrics


def fine_tune_regressor(spark: SparkSession, data_dir: str, model_dir: str | None = None, lr: float = 1e-5, batch_size: int = 16,
                        seed: int = SEED, epoch: int = 1) -> DataFrame:
    """One more epoch for a saved model, in shuffled batches of 16: each step's loss and the weights after it.

    Without ``model_dir`` the regressor is fitted and saved first. The work folder gets the fine-tuned ``model``
    and its dev ``metrics``. Examples are ordered by the MD5 of ``seed:epoch:id``.
    """
    out = work_path(spark, "fine_tune_regressor", unique=True)
    if model_dir is None:
        model_dir = f"{out}/start"
        fit_linear(spark, data_dir)[0].save(spark, model_dir)
    model = PairRegressor.load(spark, model_dir)
    ex = split_examples(spark, data_dir, "train", keep_source=False).select("id", "sentence_1", "sentence_2", "label")
    digest = F.md5(F.concat(F.lit(f"{seed}:{epoch}:"), "id").cast("binary"))
    laid = _assign(ex, [digest, "sentence_1", "sentence_2", "label"], batch_size)
    rows = feature_columns(laid, model.features, model.vocab, model.vectors, key=["row_idx"]).select("row_idx", "batch_id", "label", "_x")
    rows.write.parquet(f"{out}/batches")
    opt = AdamW(lr=lr)
    log = train_small_batches(spark.read.parquet(f"{out}/batches"), model.weights, opt, batch_size)
    last = log.select(F.max_by("weights", "step")).first()[0] or model.weights
    tuned = PairRegressor(model.features, tuple(last), {**opt.settings(), "epochs": 1, "batch_size": batch_size, "seed": seed},
                          model.vocab, model.vectors)
    tuned.save(spark, f"{out}/model")
    val_loss, val_pearson = _validate(_dev_features(spark, data_dir, tuned.features, tuned.vocab, tuned.vectors), tuned.weights)
    spark.createDataFrame([(val_loss, val_pearson)], "val_loss double, val_pearson double").write.parquet(f"{out}/metrics")
    return log.select("step", "rows", "train_loss", *[F.col("weights")[i].alias(f"w_{f}") for i, f in enumerate(tuned.features)])


def model_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save, reload in a new session and score the evaluable dev rows."""
    model, _ = fit_linear(spark, data_dir)
    path = work_path(spark, "model_persistence", unique=True)
    model.save(spark, path)
    other = spark.newSession()
    loaded = PairRegressor.load(other, path)
    dev = evaluable_dev(other, data_dir)
    return loaded.transform(dev).select("id", "prediction")


def test_saved_model(spark: SparkSession, data_dir: str, batch_size: int = 16) -> DataFrame:
    """Reload the trained model and report its batch-averaged Pearson on the test file
    (the dev file by default), batches of 16 in id order."""
    out = work_path(spark, "test_saved_model", unique=True)
    train_similarity(spark, data_dir, out)
    loaded = PairRegressor.load(spark.newSession(), f"{out}/model")
    scored = loaded.transform(evaluable_dev(spark, data_dir)).withColumn("model", F.lit("saved"))
    red = M.reduce_batches(M.batch_metrics(scored, ["model"], ["id"], batch_size), ["model"])
    whole = scored.groupBy("model").agg(F.count(F.lit(1)).alias("rows"), pearson_agg("prediction", "label").alias("pearson"))
    return red.join(whole, "model").select(
        "rows", "batches", F.col("val_pearson").alias("test_pearson"), "undefined_batches", "pearson",
        F.col("val_loss").alias("test_loss"))


def augmented_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same training on plain examples and on examples plus augmented variants."""
    base = work_path(spark, "augmented_training", unique=True)
    plain = split_examples(spark, data_dir, "train", keep_source=False)
    eda = augment_eda(plain, read_table(spark, data_dir, "synonyms"))
    rows = []
    for name, ex in (("plain", plain), ("eda", eda)):
        _, metrics, n = train_similarity(spark, data_dir, f"{base}/{name}", examples=ex)
        last = metrics.orderBy(F.col("epoch").desc()).first()
        rows.append((name, n, last["val_loss"], last["val_pearson"]))
    return spark.createDataFrame(rows, "variant string, train_rows bigint, val_loss double, val_pearson double")


def meanpool_feature_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-batch fits with and without the mean-pooled cosine feature, compared on dev."""
    features = (*LEXICAL, MEANPOOL)
    train, vocab, vectors = _train_features(spark, data_dir, features)
    train = train.select("label", "_x").persist()
    try:
        # The cosine comes last, so the model without it reads the front of the same rows.
        history = fit_together(train, [len(LEXICAL), len(features)], FULL_BATCH_STEPS, [AdamW(lr=FULL_BATCH_LR)] * 2)
    finally:
        train.unpersist()
    dev = _dev_features(spark, data_dir, features, vocab, vectors)
    rows = [(name, *_validate(dev, weights[-1])) for name, weights in zip(("lexical", "lexical_meanpool"), history)]
    return spark.createDataFrame(rows, "features string, val_loss double, val_pearson double")


def score_with_encoder(spark: SparkSession, data_dir: str, max_length: int = 160, make_predict_fn=None) -> DataFrame:
    """Test pairs tokenized to 160 ids and scored by a network in Arrow batches.

    Without a network argument a seeded stand-in encoder sized to the
    vocabulary is used; pass ``onnx_predictor(path)`` for a real one.
    """
    df = read_table(spark, data_dir, "test_pairs")
    vocab = read_table(spark, data_dir, "vocab")
    sp = T.special_ids(vocab)
    prepared = T.pad_truncate(T.tokenize(df, vocab, ["id"]), "ids", sp[T.CLS], sp[T.SEP], sp[T.PAD], max_length)
    if make_predict_fn is None:
        vocab_size = int(vocab.agg(F.max("token_id")).first()[0]) + 1
        make_predict_fn = hashed_embedding_predictor(vocab_size, sp[T.SEP])
    return _encode(prepared, make_predict_fn, max_length).select(
        "id", F.col("prediction").cast("double").alias("prediction"))


def tune_training_settings(spark: SparkSession, data_dir: str, rates=(0.01, 0.03, 0.1, 0.3), lengths=(20, 40, 80)) -> DataFrame:
    """The regressor under every learning rate and training length, ranked by dev error; saves the best model."""
    out = work_path(spark, "tune_training_settings", unique=True)
    train, _, _ = _train_features(spark, data_dir)
    dev = _dev_features(spark, data_dir, LEXICAL, None, None)
    train = train.persist()
    try:
        history = fit_together(train, len(LEXICAL), max(lengths), [AdamW(lr=r) for r in rates])
        grid = [(r, s, h[s - 1]) for r, h in zip(rates, history) for s in lengths]
        error = [F.avg(F.abs(linear(w) - F.col("label"))).alias(f"l{i}") for i, (_, _, w) in enumerate(grid)]
        fit = train.agg(*error).first()
        val = dev.agg(*error, *[pearson_agg(linear(w), F.col("label")).alias(f"r{i}") for i, (_, _, w) in enumerate(grid)]).first()
    finally:
        train.unpersist()
    losses = [None if val[f"l{i}"] is None else round(val[f"l{i}"], 9) for i in range(len(grid))]
    ranks = [1 + sum(o < mine for o in losses) if mine is not None else 1 for mine in losses]
    rank, steps, rate, weights = min((k, s, r, w) for k, (r, s, w) in zip(ranks, grid))
    PairRegressor(LEXICAL, tuple(weights), {**AdamW(lr=rate).settings(), "steps": steps, "batch": "full"}).save(spark, f"{out}/model")
    return spark.createDataFrame(
        [(r, s, fit[f"l{i}"], val[f"l{i}"], val[f"r{i}"], k) for i, ((r, s, _), k) in enumerate(zip(grid, ranks))],
        "learning_rate double, steps int, train_loss double, val_loss double, val_pearson double, rank int")
