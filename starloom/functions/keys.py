"""Hash keys for plays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.temporal import epoch_seconds


def play_key(session_id: str = "sessionId", item: str = "itemInSession", ts: str = "ts") -> Column:
    """Lower-case hex MD5 of session id, item and epoch milliseconds joined by '|'.

    Unique per play, unlike :func:`hourly_play_key`: two plays of one session in one
    second still differ by item.
    """
    return F.md5(F.concat_ws("|", F.col(session_id).cast("string"), F.col(item).cast("string"), F.col(ts).cast("string")))


def hourly_play_key(session_id: str = "sessionId", ts: str = "ts") -> Column:
    """MD5 of the session id followed directly by the start second as 'yyyy-MM-dd HH:mm:ss'.

    This is the hourly loader's key: plays of one session within one second share it,
    and a NULL session gives NULL.
    """
    start = F.date_format(epoch_seconds(ts), "yyyy-MM-dd HH:mm:ss")
    return F.md5(F.concat(F.col(session_id).cast("string"), start))
