"""ONNX regressor inference on Arrow batches inside Spark tasks."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module's functions by value, so executors only need NumPy, Arrow and ONNX Runtime installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def onnx_prediction(broadcast_model: Broadcast, features: Column) -> Column:
    """Score ``features`` with an ONNX model that maps one matrix to one value per row. Each task loads it once."""

    @F.arrow_udf("double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(
            broadcast_model.value, options, providers=["CPUExecutionProvider"]
        )
        (model_input,) = session.get_inputs()
        dtype = np.float64 if model_input.type == "tensor(double)" else np.float32
        for batch in batches:
            matrix = batch.flatten().to_numpy().reshape(len(batch), -1).astype(dtype)
            yield pa.array(
                session.run(None, {model_input.name: matrix})[0].reshape(len(batch)),
                pa.float64(),
            )

    return predict(features)
