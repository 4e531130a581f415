"""Distribution of this package to executors, for steps that run Python inside tasks."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from touchline.scratch import new_scratch_path
from touchline.sources.files import write_bytes

_SHIP_CODE_LOCK = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_code(spark: SparkSession) -> None:
    """Zip this package and register it with ``addPyFile``, once per application, so that executors can import it."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _SHIP_CODE_LOCK:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        zip_path = f"{new_scratch_path(spark, 'touchline')}.zip"
        write_bytes(spark, zip_path, buffer.getvalue())
        sc.addPyFile(zip_path)
        _shipped_app_ids.add(sc.applicationId)
