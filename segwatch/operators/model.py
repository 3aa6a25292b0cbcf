"""The sequence autoencoder on Spark: weights table, scoring and training.

The model has a fixed size (267,288 values at 256 units) independent of the
data, so it is the one thing that travels through the driver: it is loaded
from its six-row weights table and broadcast to the tasks.  Windows never
leave the executors.

Scoring is a ``mapInArrow`` over the window table, batched across series.
Training is data-parallel model averaging: the windows are hashed into
shards (one partition each, sized to fit a task), and each round every shard
runs local Adam epochs from the broadcast weights; Spark averages the shard
weights by window count, and the one mean model is broadcast for the next round.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segwatch.operators import lstm
from segwatch.session import path_exists, work_dir
from segwatch.settings import BATCH_SIZE, CHANNELS, ENCODER_UNITS, EPOCHS, LEARNING_RATE, WINDOW_DAYS
from segwatch.sources.loads import add_load, read_loads
from segwatch.sources.tables import AE_WEIGHTS_SCHEMA

GATE_ORDER = "i,f,g,o"


def ship_with_tasks(*others: str) -> None:
    """Pickle this module, the LSTM module and ``others`` by value into the tasks that use them.

    Executors then need NumPy and PyArrow but not this package installed.
    """
    import sys

    from pyspark import cloudpickle

    for name in (lstm.__name__, __name__, *others):
        cloudpickle.register_pickle_by_value(sys.modules[name])


def params_from_rows(rows) -> dict[str, np.ndarray]:
    """Tensors from weights-table rows (``tensor``, ``shape``, ``values`` row-major)."""
    params = {}
    for r in rows:
        if r["gate_order"] != GATE_ORDER:
            raise ValueError(f"unsupported gate order {r['gate_order']!r}")
        params[r["tensor"]] = np.asarray(r["values"], dtype=np.float64).reshape(tuple(r["shape"]))
    missing = set(lstm.PARAM_NAMES) - set(params)
    if missing:
        raise ValueError(f"weights table lacks {sorted(missing)}")
    return params


def load_params(weights: DataFrame) -> dict[str, np.ndarray]:
    """Bring the six weight rows of a fixed-size model to the driver."""
    return params_from_rows(weights.collect())


def weights_rows(params: dict[str, np.ndarray]) -> list[tuple]:
    """Rows of the weights table for ``params``."""
    units = params["encoder/recurrent_kernel"].shape[0]
    channels = params["decoder/recurrent_kernel"].shape[0]
    rows = []
    for name in lstm.PARAM_NAMES:
        layer = name.split("/")[0]
        arr = np.asarray(params[name], dtype=np.float32)
        rows.append(
            (
                name,
                layer,
                int(units if layer == "encoder" else channels),
                GATE_ORDER,
                [int(s) for s in arr.shape],
                arr.ravel().tolist(),
            )
        )
    return rows


def weights_frame(spark: SparkSession, params: dict[str, np.ndarray]) -> DataFrame:
    """The model as a six-row DataFrame in the weights-table schema."""
    return spark.createDataFrame(weights_rows(params), AE_WEIGHTS_SCHEMA)


def _window_array(col: pa.Array, lag: int, channels: int) -> np.ndarray:
    n = len(col)
    flat = col.flatten().flatten().to_numpy(zero_copy_only=False)
    return np.asarray(flat, dtype=np.float64).reshape(n, lag, channels)


def _nested_list(values: np.ndarray) -> pa.Array:
    n, lag, channels = values.shape
    inner = pa.ListArray.from_arrays(
        pa.array(np.arange(0, n * lag * channels + 1, channels, dtype=np.int32)),
        pa.array(values.ravel(), type=pa.float64()),
    )
    return pa.ListArray.from_arrays(
        pa.array(np.arange(0, n * lag + 1, lag, dtype=np.int32)), inner
    )


def reconstruct_windows(
    windows: DataFrame,
    params: dict[str, np.ndarray],
    keep: tuple[str, ...] = ("series_id", "start_pos"),
    lag: int = WINDOW_DAYS,
    channels: int = CHANNELS,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``recon``: the autoencoder's reconstruction of every window ``x``.

    Runs per Arrow batch of windows (many series at once) with broadcast
    weights; only ``keep`` and ``x`` cross into Python.
    """
    spark = windows.sparkSession
    ship_with_tasks()
    bc = spark.sparkContext.broadcast(params)
    keep = tuple(keep)
    # The window table is small in bytes but heavy in arithmetic, so the
    # partition count is set explicitly: size-based coalescing would put it
    # all in one task.
    parts = partitions or spark.sparkContext.defaultParallelism
    src = windows.select(*keep, "x").repartition(parts, keep[0])
    out_schema = T.StructType(
        [src.schema[k] for k in keep]
        + [T.StructField("recon", T.ArrayType(T.ArrayType(T.DoubleType())))]
    )

    def run(batches):
        p = bc.value
        for rb in batches:
            if rb.num_rows == 0:
                continue
            x = _window_array(rb.column("x"), lag, channels)
            y = lstm.reconstruct(p, x)
            cols = [rb.column(k) for k in keep] + [_nested_list(y)]
            yield pa.RecordBatch.from_arrays(cols, names=list(keep) + ["recon"])

    return src.mapInArrow(run, out_schema)


MODEL_ROWS = "shard int, n long, step long, loss double, name string, body binary"
FAN_IN = 32  # copies of one tensor that a task averages


def _shard_trainer(shared, epochs, batch_size, lr, seed, lag, channels):
    """Local training on the one shard of a partition; yields its weights and Adam moments."""

    def run(batches):
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        rows = pa.Table.from_batches(batches).sort_by("_order")
        x = np.concatenate([_window_array(c, lag, channels) for c in rows.column("x").chunks])
        shard = rows.column("_shard")[0].as_py()
        params, state = shared.value
        trained, (m, v, step), loss = lstm.train_epochs(params, x, epochs, batch_size, lr, seed + shard, state)
        named = {f"{kind}:{k}": t[k].tobytes() for kind, t in (("p", trained), ("m", m), ("v", v)) for k in t}
        yield pa.RecordBatch.from_pylist(
            [{"shard": shard, "n": len(x), "step": step, "loss": loss, "name": k, "body": b} for k, b in named.items()],
            pa.schema([("shard", pa.int32()), ("n", pa.int64()), ("step", pa.int64()), ("loss", pa.float64()),
                       ("name", pa.string()), ("body", pa.binary())]),
        )

    return run


def _mean(rows: pa.Table) -> pa.Table:
    """One tensor averaged over its copies by their windows."""
    copies = sorted(rows.to_pylist(), key=lambda r: r["shard"])
    n = sum(r["n"] for r in copies)
    body = sum(np.frombuffer(r["body"], np.float32).astype(float) * (r["n"] / n) for r in copies)
    mean = copies[0] | {
        "shard": copies[0]["shard"] // FAN_IN, "n": n, "step": max(r["step"] for r in copies),
        "loss": sum(r["loss"] * r["n"] for r in copies) / n, "body": body.astype(np.float32).tobytes(),
    }
    return pa.Table.from_pylist([mean], rows.select(list(mean)).schema)


def average_models(models: DataFrame, shards: int) -> DataFrame:
    """The mean of all shards' tensors, in levels of ``FAN_IN`` copies, so that one model is left."""
    while True:
        group = F.floor(F.col("shard") / FAN_IN)
        models = models.groupBy("name", group.alias("_group")).applyInArrow(_mean, MODEL_ROWS)
        shards = -(-shards // FAN_IN)
        if shards == 1:
            return models


def shard_windows(windows: DataFrame, n_shards: int, order: tuple[str, ...]) -> DataFrame:
    """Hash the windows into ``n_shards`` shards, each a partition of its own."""
    shard = F.pmod(F.xxhash64(*order), F.lit(n_shards)).cast("int")
    return (
        windows.select(F.col("x"), shard.alias("_shard"), F.xxhash64(*order).alias("_order"))
        .repartitionById(n_shards, F.col("_shard"))
    )


ROUND_ROWS = "shards int, windows string, name string, step long, loss double, shape array<int>, body binary"


def _store_round(
    spark: SparkSession, path: str, epoch: int, shards: int, windows: str, params: dict, state: tuple, loss: float
) -> None:
    """Store what later rounds depend on: weights, Adam moments and step, and where the windows are.

    Spark moves the round into the table when it is complete, so a stop while
    it is written leaves the round before as the last one.
    """
    tensors = {f"{kind}:{k}": t[k] for kind, t in zip("pmv", (params, *state[:2])) for k in t}
    rows = [
        (shards, windows, name, int(state[2]), float(loss), [int(n) for n in t.shape], np.asarray(t, np.float32).tobytes())
        for name, t in tensors.items()
    ]
    add_load(spark.createDataFrame(rows, ROUND_ROWS).coalesce(1), f"{path}/rounds", str(epoch))


def _last_round(spark: SparkSession, path: str) -> tuple | None:
    """``(epoch, shards, windows, params, state)`` of the last stored round, if any."""
    if not path_exists(spark, f"{path}/rounds"):
        return None
    rounds = read_loads(spark, f"{path}/rounds", ROUND_ROWS).withColumn("epoch", F.col("load").cast("int"))
    last = rounds.agg(F.max("epoch")).first()[0]
    if last is None:
        return None
    rows = rounds.where(F.col("epoch") == last).collect()  # one model
    tensors = {r["name"]: np.frombuffer(r["body"], np.float32).reshape(r["shape"]) for r in rows}
    params, m, v = ({k[2:]: t for k, t in tensors.items() if k.startswith(f"{kind}:")} for kind in "pmv")
    return last, rows[0]["shards"], rows[0]["windows"], params, (m, v, rows[0]["step"])


def stored_windows(spark: SparkSession, progress: str) -> DataFrame | None:
    """The windows of a training that was interrupted; None if it has not stored a round yet."""
    last = _last_round(spark, progress)
    return spark.read.parquet(last[2]) if last else None


def fit_sequence_model(
    windows: DataFrame,
    units: int = ENCODER_UNITS,
    epochs: int = EPOCHS,
    batch_size: int = BATCH_SIZE,
    lr: float = LEARNING_RATE,
    local_epochs: int = 10,
    rows_per_shard: int = 2000,
    seed: int = 0,
    order: tuple[str, ...] = ("series_id", "start_pos"),
    lag: int = WINDOW_DAYS,
    channels: int = CHANNELS,
    init: dict[str, np.ndarray] | None = None,
    progress: str | None = None,
    stop_after: int | None = None,
) -> tuple[dict[str, np.ndarray], list[float]]:
    """Train the autoencoder to reproduce its input windows under mean absolute error.

    ``epochs`` passes in total, run as rounds of ``local_epochs`` per shard.
    After every round Spark averages the shard weights and Adam moments by
    window count, so one model reaches the driver however many shards there
    are.  The shard count follows the data (``rows_per_shard``).  The sharded
    windows are checkpointed to the shared checkpoint folder, because every
    round re-reads them.  Returns the weights and the mean loss of each round.

    With ``progress``, a folder of this training alone, every round is stored
    there.  The same call after an interruption then goes on from the last
    round, on the stored windows (see :func:`stored_windows`), and ends with
    the same weights.
    ``stop_after`` ends this call early, after so many epochs in all.
    """
    spark = windows.sparkSession
    ship_with_tasks()
    work_dir(spark)
    done, state = 0, None
    last = _last_round(spark, progress) if progress else None
    if last:
        done, n_shards, kept, params, state = last
        sharded = spark.read.parquet(kept).repartitionById(n_shards, F.col("_shard")).checkpoint()
    else:
        windows = windows.select("x", *order).checkpoint()  # counted, then dealt out
        n_windows = windows.count()
        params = init or lstm.init_params(units, channels, seed)
        if n_windows == 0:
            return params, []
        n_shards = -(-n_windows // rows_per_shard)
        sharded = shard_windows(windows, n_shards, order).checkpoint()
        kept = ""
        if progress:
            kept = f"{progress}/windows-{uuid.uuid4().hex}"  # a try that broke off may have left some
            sharded.write.parquet(kept)
    shapes = lstm.param_shapes(units, channels)
    losses = []
    for first in range(done, min(epochs, stop_after or epochs), local_epochs):
        shared = spark.sparkContext.broadcast((params, state))
        now = min(local_epochs, epochs - first)
        run = _shard_trainer(shared, now, batch_size, lr, seed * 1_000_003 + first * 7919, lag, channels)
        rows = {r["name"]: r for r in average_models(sharded.mapInArrow(run, MODEL_ROWS), n_shards).collect()}
        shared.unpersist()
        params, m, v = (
            {k: np.frombuffer(rows[f"{kind}:{k}"]["body"], np.float32).reshape(shapes[k]) for k in shapes} for kind in "pmv"
        )
        best = rows[f"p:{lstm.PARAM_NAMES[0]}"]
        state = (m, v, best["step"])
        losses.append(best["loss"])
        if progress:
            _store_round(spark, progress, first + now, n_shards, kept, params, state, best["loss"])
    return {k: p.astype(float) for k, p in params.items()}, losses
