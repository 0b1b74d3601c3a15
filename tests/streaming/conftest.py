import pytest

from tillhouse.streaming.runner import StreamRunner


class CrashingRunner(StreamRunner):
    """Runner that fails after writing a micro-batch but before the checkpoint commit, forcing a replay."""

    def start(self, stream_df, write_batch, output_mode="append"):
        def write_and_crash(batch_df, batch_name):
            write_batch(batch_df, batch_name)
            raise ConnectionError("crash made up for the test")

        return super().start(stream_df, write_and_crash, output_mode)


@pytest.fixture
def work_off(tmp_path_factory):
    """Return a function that runs a streaming job until all available input is processed.

    With ``crash=True``, the job fails once and then restarts from the same checkpoint.
    """
    checkpoint_dir = str(tmp_path_factory.mktemp("checkpoint"))

    def run_job(job, crash=False):
        if crash:
            with pytest.raises(Exception, match="crash made up"):
                job(CrashingRunner(checkpoint_dir)).awaitTermination()
        job(StreamRunner(checkpoint_dir)).awaitTermination()

    return run_job


@pytest.fixture
def land(spark, tmp_path_factory):
    """Return a function that appends a DataFrame to a landing directory and reads the directory as a stream."""
    landing_dir = str(tmp_path_factory.mktemp("landing"))

    def append_and_read_stream(df):
        df.write.mode("append").parquet(landing_dir)
        return spark.readStream.schema(df.schema).parquet(landing_dir)

    return append_and_read_stream
