"""Pretrained-network features: run an ONNX network the user supplies on every valid image.

A network is described by a ``NetworkSpec``: the input size it expects, its
tensor layout, channel order and pixel scaling, and which output holds the
feature vector.  Images are decoded, converted to the network's channels,
resized bilinearly and scaled inside an Arrow-batched ``mapInPandas``; each
task loads the network once and runs it on batches of images.  The
network file is shipped to the executors with ``SparkContext.addFile``.

The five pretrained backbones are presets; they need their network files,
which are not bundled, and a preset without one raises.
"""

from __future__ import annotations

import posixpath
import sys
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessella.functions import png
from tessella.functions.png import NotAnImage, decode_png


@dataclass(frozen=True)
class NetworkSpec:
    """How images are fed to a network and where its features come out.

    ``value = (pixel * scale - mean[c]) / std[c]`` per channel after the
    channel order is applied; ``layout`` is "NCHW" or "NHWC"; ``channels`` is
    1 (grey) or 3; ``output`` names the feature output (the first if None).
    """

    name: str
    height: int
    width: int
    channels: int = 3
    layout: str = "NHWC"
    channel_order: str = "RGB"
    scale: float = 1.0
    mean: tuple[float, ...] = field(default=(0.0, 0.0, 0.0))
    std: tuple[float, ...] = field(default=(1.0, 1.0, 1.0))
    output: str | None = None


# Input sizes of the pretrained backbones and the pixel scaling their
# published weights were trained with: 'tf' style scales to [-1, 1] in RGB,
# 'caffe' style subtracts the ImageNet channel means in BGR order.
_TF_STYLE = dict(scale=1 / 127.5, mean=(1.0, 1.0, 1.0), std=(1.0, 1.0, 1.0), channel_order="RGB")
_CAFFE_STYLE = dict(scale=1.0, mean=(103.939, 116.779, 123.68), std=(1.0, 1.0, 1.0), channel_order="BGR")
PRESETS = {
    "inception_v3": NetworkSpec("InceptionV3", 299, 299, **_TF_STYLE),
    "xception": NetworkSpec("Xception", 299, 299, **_TF_STYLE),
    "vgg16": NetworkSpec("VGG16", 224, 224, **_CAFFE_STYLE),
    "vgg19": NetworkSpec("VGG19", 224, 224, **_CAFFE_STYLE),
    "resnet50": NetworkSpec("ResNet50", 224, 224, **_CAFFE_STYLE),
}


def preset(backbone: str, model_file: str | None) -> tuple[NetworkSpec, str]:
    """The spec of a pretrained backbone with its network file; raises without one."""
    if backbone not in PRESETS:
        raise ValueError(f"unknown pretrained backbone: {backbone}")
    if not model_file:
        raise ValueError(f"backbone {backbone} needs its network file; none is bundled")
    return PRESETS[backbone], model_file


def _resize(image: np.ndarray, height: int, width: int) -> np.ndarray:
    """Bilinear resize of an (h, w, c) float image, pixel centres aligned."""
    h, w, _ = image.shape
    if (h, w) == (height, width):
        return image
    ys = np.clip((np.arange(height) + 0.5) * h / height - 0.5, 0, h - 1)
    xs = np.clip((np.arange(width) + 0.5) * w / width - 0.5, 0, w - 1)
    y0, x0 = np.floor(ys).astype(int), np.floor(xs).astype(int)
    y1, x1 = np.minimum(y0 + 1, h - 1), np.minimum(x0 + 1, w - 1)
    wy, wx = (ys - y0)[:, None, None], (xs - x0)[None, :, None]
    top = image[y0][:, x0] * (1 - wx) + image[y0][:, x1] * wx
    bottom = image[y1][:, x0] * (1 - wx) + image[y1][:, x1] * wx
    return top * (1 - wy) + bottom * wy


def network_input(data: bytes, spec: NetworkSpec) -> np.ndarray | None:
    """One image's input tensor (without the batch axis), or None if not an image."""
    try:
        pixels = decode_png(data).astype(np.float64)
    except (NotAnImage, TypeError):
        return None
    if spec.channels == 1:
        grey = pixels[:, :, :1] if pixels.shape[2] == 1 else pixels[:, :, :3].mean(axis=2, keepdims=True)
        image = grey
    else:
        image = np.repeat(pixels, 3, axis=2) if pixels.shape[2] == 1 else pixels[:, :, :3]
        if spec.channel_order == "BGR":
            image = image[:, :, ::-1]
    image = _resize(image, spec.height, spec.width)
    mean = np.asarray(spec.mean[: spec.channels], dtype=np.float64)
    std = np.asarray(spec.std[: spec.channels], dtype=np.float64)
    tensor = (image * spec.scale - mean) / std
    if spec.layout == "NCHW":
        tensor = np.transpose(tensor, (2, 0, 1))
    return tensor.astype(np.float32)


_SESSIONS: dict[str, object] = {}


def _session(path: str):
    if path not in _SESSIONS:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        _SESSIONS[path] = onnxruntime.InferenceSession(path, options, providers=["CPUExecutionProvider"])
    return _SESSIONS[path]


def _run_batches(batches, file_name: str, spec: NetworkSpec, batch_size: int, keep: list[str]):
    from pyspark import SparkFiles

    session = _session(SparkFiles.get(file_name))
    input_name = session.get_inputs()[0].name
    outputs = [o.name for o in session.get_outputs()]
    output = spec.output or outputs[0]
    for pdf in batches:
        tensors = [network_input(None if b is None else bytes(b), spec) for b in pdf["content"]]
        features: list = [None] * len(tensors)
        ready = [i for i, t in enumerate(tensors) if t is not None]
        for start in range(0, len(ready), batch_size):
            chunk = ready[start : start + batch_size]
            batch = np.stack([tensors[i] for i in chunk])
            (result,) = session.run([output], {input_name: batch})
            flat = np.asarray(result, dtype=np.float64).reshape(len(chunk), -1)
            for i, row in zip(chunk, flat):
                features[i] = row.tolist()
        out = pdf[keep].copy()
        out["features"] = pd.Series(features, dtype=object)
        yield out


def featurize_with_network(
    images: DataFrame, model_file: str, spec: NetworkSpec, batch_size: int = 32
) -> DataFrame:
    """Add ``backbone`` (the spec's name) and ``features`` to rows with ``content``;
    rows whose bytes are not an image are dropped.  ``content`` is dropped."""
    spark = images.sparkSession
    spark.sparkContext.addFile(model_file)
    file_name = posixpath.basename(model_file)
    keep = [c for c in images.columns if c != "content"]
    schema = T.StructType(
        [f for f in images.schema.fields if f.name != "content"]
        + [T.StructField("features", T.ArrayType(T.DoubleType()))]
    )
    featurized = images.mapInPandas(
        lambda batches: _run_batches(batches, file_name, spec, batch_size, keep), schema
    )
    return featurized.where(F.col("features").isNotNull()).withColumn("backbone", F.lit(spec.name))


# Ship the decoder and this module's helpers with the tasks by value, so
# Python workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(png)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def featurize_pretrained(
    listing: DataFrame, backbone: str, model_file: str | None, prefix: str | None = None
) -> DataFrame:
    """Penultimate-layer features of a pretrained backbone for every valid
    corpus image: path, backbone, class_name, features."""
    from tessella.operators.corpus import valid_images
    from tessella.sources.listing import CORPORA_PREFIX

    spec, path = preset(backbone, model_file)
    images = valid_images(listing, prefix or CORPORA_PREFIX).select("path", "class_name", "content")
    return featurize_with_network(images, path, spec).select("path", "backbone", "class_name", "features")
