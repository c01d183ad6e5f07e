"""Waveform files: fixed-length miniSEED records of float samples.

Reading takes records of any length; a written record is 512 bytes, big-endian: the 48-byte fixed header (sequence number,
quality ``D``, station 8-13, location 13-15, channel 15-18, network 18-20, start
time as year, day of year, hour, minute, second and ten-thousandths 20-30,
sample count 30-32, rate factor 32-34 and multiplier 34-36, one blockette, data
offset 64), a Blockette 1000 (encoding 4 = 32-bit float, big-endian word order,
record length 2^9), then up to 112 float samples. A record's start time has a
resolution of 100 microseconds.

Writing: records are cut and encoded in Spark (one row per record); each file
is assembled by one task from its own records and written through
``pyarrow.fs``, so any filesystem Arrow can open works. Reading: the
``binaryFile`` source lists the files; Spark splits the content into records and
a small Arrow-batched decoder turns each record into header fields and samples.
"""

from __future__ import annotations

import struct

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minequake.functions.udf import lazy_pandas_udf

RECORD_LENGTH = 512
DATA_OFFSET = 64
SAMPLES_PER_RECORD = (RECORD_LENGTH - DATA_OFFSET) // 4
ENCODING_FLOAT32 = 4

RECORD_FIELDS = ("station string, location string, channel string, network string, start_time timestamp, "
                 "n_samples int, sample_rate double, encoding int, samples array<double>")


def rate_factors(rate: float) -> tuple[int, int]:
    """SEED rate factor and multiplier for a sampling rate in Hz."""
    if rate >= 1 and float(rate).is_integer() and rate <= 32767:
        return int(rate), 1
    if rate >= 1:
        return int(round(rate * 100)), -100
    return -int(round(1 / rate)), 1


def rate_from_factors(factor: int, mult: int) -> float:
    """Sampling rate in Hz from the SEED factor and multiplier."""
    if factor == 0 or mult == 0:
        return 0.0
    f = float(factor) if factor > 0 else -1.0 / factor
    m = float(mult) if mult > 0 else -1.0 / mult
    return f * m


def encode_record(seq: int, station: str, location: str, channel: str, network: str, start: pd.Timestamp,
                  rate: float, samples) -> bytes:
    """One 512-byte record holding at most 112 samples (padded with zeros)."""
    x = np.asarray(samples, dtype=">f4")
    if len(x) > SAMPLES_PER_RECORD:
        raise ValueError("too many samples for one record")
    t = pd.Timestamp(start)
    tt = t.timetuple()
    factor, mult = rate_factors(float(rate))
    head = struct.pack(">6scc5s2s3s2sHHBBBBHHhhBBBBiHH",
                       f"{seq % 1000000:06d}".encode(), b"D", b" ", station.encode()[:5].ljust(5),
                       location.encode()[:2].ljust(2), channel.encode()[:3].ljust(3),
                       network.encode()[:2].ljust(2), tt.tm_year, tt.tm_yday, tt.tm_hour, tt.tm_min, tt.tm_sec,
                       0, (t.microsecond // 100), len(x), factor, mult, 0, 0, 0, 1, 0, DATA_OFFSET, 48)
    b1000 = struct.pack(">HHBBBB", 1000, 0, ENCODING_FLOAT32, 1, 9, 0)
    body = x.tobytes()
    return head + b1000 + bytes(DATA_OFFSET - 48 - len(b1000)) + body + bytes(RECORD_LENGTH - DATA_OFFSET - len(body))


def decode_record(rec: bytes) -> dict | None:
    """Header fields and float samples of one record, read from the data offset
    the header gives (None when the record is too short for its count)."""
    if rec is None or len(rec) < 48:
        return None
    (station, location, channel, network) = (rec[8:13], rec[13:15], rec[15:18], rec[18:20])
    year, doy, hour, minute, second, _, frac, count, factor, mult = struct.unpack(">HHBBBBHHhh", rec[20:36])
    start = pd.Timestamp(year=year, month=1, day=1) + pd.Timedelta(days=doy - 1, hours=hour, minutes=minute,
                                                                   seconds=second, microseconds=frac * 100)
    encoding = rec[52] if len(rec) > 52 and struct.unpack(">H", rec[48:50])[0] == 1000 else None
    offset = struct.unpack(">H", rec[44:46])[0] or DATA_OFFSET
    data = rec[offset:offset + 4 * count]
    if len(data) < 4 * count:
        return None
    samples = np.frombuffer(data, dtype=">f4").astype(float) if encoding in (None, ENCODING_FLOAT32) else None
    return {"station": station.decode().strip(), "location": location.decode().strip(),
            "channel": channel.decode().strip(), "network": network.decode().strip(), "start_time": start,
            "n_samples": count, "sample_rate": rate_from_factors(factor, mult),
            "encoding": None if encoding is None else int(encoding),
            "samples": None if samples is None else samples.tolist()}


@lazy_pandas_udf(RECORD_FIELDS)
def _decode_udf(records: pd.Series) -> pd.DataFrame:
    rows = [decode_record(bytes(r)) if r is not None else None for r in records]
    cols = [c.split(" ")[0] for c in RECORD_FIELDS.split(", ")]
    return pd.DataFrame([r if r is not None else dict.fromkeys(cols) for r in rows], columns=cols)


@lazy_pandas_udf("binary")
def _encode_udf(seq: pd.Series, station: pd.Series, location: pd.Series, channel: pd.Series, network: pd.Series,
                start: pd.Series, rate: pd.Series, samples: pd.Series) -> pd.Series:
    return pd.Series([encode_record(*a) for a in zip(seq, station, location, channel, network, start, rate,
                                                     samples)])


def to_records(traces: DataFrame, file_keys: list[str]) -> DataFrame:
    """One row per 512-byte record of each trace: the file keys, the trace keys,
    the record's index within its trace and its bytes. NaN samples are written
    as NaN floats."""
    per = F.lit(SAMPLES_PER_RECORD)
    last = F.floor((F.size("samples") - 1) / per).cast("int")
    # slice the samples first, so that exploded rows carry one record's samples and not the whole trace
    pieces = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("samples", i * per + 1, per))
    t = traces.where(F.size("samples") > 0).select(
        *dict.fromkeys([*file_keys, "sensor", "location", "channel", "network", "start_time", "sample_rate"]),
        F.posexplode(pieces).alias("_r", "_piece"))
    start_us = F.unix_micros("start_time") + F.round(F.col("_r") * per * 1e6 / F.col("sample_rate")).cast("bigint")
    # record times are stored to 100 microseconds
    start = F.timestamp_micros(F.round(start_us / 100).cast("bigint") * 100)
    rec = _encode_udf(F.col("_r"), F.col("sensor"), F.col("location"), F.col("channel"), F.col("network"), start,
                      F.col("sample_rate"), F.col("_piece"))
    return t.select(*file_keys, "sensor", "channel", "start_time", F.col("_r").alias("record_index"),
                    rec.alias("record"))


def _write_file(pdf: pd.DataFrame, out: str, keys: list[str], suffix: str) -> pd.DataFrame:
    from pyarrow import fs
    pdf = pdf.sort_values(["sensor", "channel", "start_time", "record_index"], kind="mergesort")
    stem = "_".join(str(pdf[k].iloc[0]) for k in keys)
    filesystem, base = fs.FileSystem.from_uri(out) if "://" in out else (fs.LocalFileSystem(), out)
    filesystem.create_dir(base, recursive=True)
    path = f"{base.rstrip('/')}/{stem}{suffix}"
    tmp = f"{path}.partial"
    with filesystem.open_output_stream(tmp) as fh:
        for rec in pdf["record"]:
            fh.write(bytes(rec))
    filesystem.move(tmp, path)
    row = {k: pdf[k].iloc[0] for k in keys}
    row.update({"path": path, "n_records": len(pdf), "n_traces": int(pdf[["sensor", "channel", "start_time"]]
                                                                       .drop_duplicates().shape[0]),
                "n_bytes": int(len(pdf) * RECORD_LENGTH)})
    return pd.DataFrame([row])


def write_waveform_files(traces: DataFrame, out: str, per_sensor: bool = False,
                         suffix: str = ".mseed") -> DataFrame:
    """Write one file per event (or per event and sensor) below ``out`` and return
    the manifest: keys, path, record, trace and byte counts.

    ``traces``: event_id, network, sensor, location, channel, start_time,
    sample_rate, samples. A file is written by the one task that holds its
    records (an event's traces are bounded by the sensor inventory); a retried
    task writes the same bytes again and renames them into place."""
    keys = ["event_id", "sensor"] if per_sensor else ["event_id"]
    recs = to_records(traces, keys)
    schema = ", ".join(f"{k} string" for k in keys) + ", path string, n_records long, n_traces long, n_bytes long"
    return recs.groupBy(*keys).applyInPandas(lambda g: _write_file(g, out, keys, suffix), schema)


def split_records(files: DataFrame, default_length: int = RECORD_LENGTH) -> DataFrame:
    """Records of waveform files (``path``, binary ``content``): file, record index, bytes, header fields and samples.

    The record length is read from the first record's Blockette 1000; files without one have records of
    ``default_length`` bytes. A trailing piece shorter than a record is dropped, as are empty and null files.
    """
    from minequake.functions.udf import restore_nan
    has_blockette = F.hex(F.substring("content", 49, 2)) == "03E8"
    exponent = F.conv(F.hex(F.substring("content", 55, 1)), 16, 10).cast("int")
    length = F.when(has_blockette & exponent.between(7, 20), F.call_function("shiftleft", F.lit(1), exponent)).otherwise(default_length)
    sized = files.withColumn("_size", length).withColumn("_n", F.floor(F.octet_length("content") / F.col("_size")).cast("int"))
    # slice the content first, so that exploded rows carry one record each and not the whole file
    pieces = F.transform(F.sequence(F.lit(0), F.col("_n") - 1),
                         lambda i: F.substring(F.col("content"), i * F.col("_size") + 1, F.col("_size")))
    recs = sized.where("_n > 0").select(F.col("path").alias("file"), pieces.alias("_recs")) \
        .select("file", F.posexplode("_recs").alias("record_index", "record"))
    recs = recs.select("file", "record_index", "record", _decode_udf(F.col("record")).alias("_h")) \
        .select("file", "record_index", "record", "_h.*")
    return recs.withColumn("samples", restore_nan(F.col("samples")))


def read_waveform_files(spark: SparkSession, path: str, glob: str = "*.mseed") -> DataFrame:
    """The records of every file below ``path``, as :func:`split_records` returns them."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true") \
        .load(path)
    return split_records(files)


def regroup_records(records: DataFrame) -> DataFrame:
    """Per file and start time: the records sharing that start time concatenated
    in file order, with their count and channels."""
    g = records.groupBy("file", "start_time").agg(
        F.array_sort(F.collect_list(F.struct("record_index", "channel", "record"))).alias("_r"))
    blob = F.unhex(F.array_join(F.transform("_r", lambda r: F.hex(r["record"])), ""))
    return g.select("file", "start_time", F.size("_r").alias("n_records"),
                    F.transform("_r", lambda r: r["channel"]).alias("channels"),
                    F.transform("_r", lambda r: r["record_index"]).alias("record_indexes"), blob.alias("block"))


def pair_event_files(files: DataFrame, event_ext: str = "xml", waveform_ext: str = "mseed") -> DataFrame:
    """Pair each event file with the waveform file of the same stem in the same
    folder for bulk upload.

    ``files`` has one ``path`` per file; repeated paths count once. Returns one row per stem and folder: both
    paths, ``status`` ("paired" or "rejected") and the reason of a rejection."""
    pattern = r"^(?:(.*)/)?([^/]+)\.([^./]+)$"
    f = files.select("path").distinct().select(
        "path", F.regexp_extract("path", pattern, 1).alias("folder"), F.regexp_extract("path", pattern, 2).alias("stem"),
        F.lower(F.regexp_extract("path", pattern, 3)).alias("ext"))
    event, waveform = (F.min(F.when(F.col("ext") == ext.lower(), F.col("path"))) for ext in (event_ext, waveform_ext))
    j = f.where(F.col("ext").isin(event_ext.lower(), waveform_ext.lower())).groupBy("folder", "stem").agg(
        event.alias("event_file"), waveform.alias("waveform_file"))
    paired = F.col("event_file").isNotNull() & F.col("waveform_file").isNotNull()
    return j.select("folder", "stem", "event_file", "waveform_file",
                    F.when(paired, "paired").otherwise("rejected").alias("status"),
                    F.when(F.col("event_file").isNull(), "no event file")
                    .when(F.col("waveform_file").isNull(), "no waveform file").alias("reason"))
