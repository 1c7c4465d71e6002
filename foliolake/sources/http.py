"""Transport layer for all HTTP requests."""

from collections.abc import Callable, Iterable, Mapping
from http.client import (
    HTTPConnection,
    HTTPResponse,
    HTTPSConnection,
    ImproperConnectionState,
    IncompleteRead,
)
from typing import Protocol
from urllib.parse import urljoin, urlsplit
from urllib.request import getproxies, proxy_bypass

OK = 200
REDIRECTS = (301, 302, 303, 307, 308)
MAX_REDIRECTS = 10
CHUNK_BYTES = 2**20

# A response body: either fully buffered, or streamed in chunks that must be consumed before the next request.
Body = bytes | Iterable[bytes]


class Transport(Protocol):
    """Sends one request and returns the response status and body. Raises on connection loss or timeout."""

    def __call__(
        self,
        url: str,
        timeout: float,
        body: bytes | None = None,
        headers: Mapping[str, str] | None = None,
    ) -> tuple[int, Body]: ...


def iter_body_chunks(body: Body) -> Iterable[bytes]:
    """Return the body as an iterable of chunks."""
    return [body] if isinstance(body, bytes) else body


def whole(body: Body) -> bytes:
    """Read the entire body into memory."""
    return b"".join(iter_body_chunks(body))


def open_connection(scheme: str, host: str, timeout: float) -> HTTPConnection:
    """Create a connection to a host, tunneling through a proxy if the environment configures one."""
    proxy = None if proxy_bypass(host) else getproxies().get(scheme)
    connection_class = {"http": HTTPConnection, "https": HTTPSConnection}[scheme]
    connection = connection_class(
        urlsplit(proxy).netloc if proxy else host, timeout=timeout
    )
    if proxy:
        connection.set_tunnel(host)
    return connection


class Client:
    """A `Transport` with one persistent connection per host. Each task gets a copy with its own connections."""

    def __init__(
        self, connect: Callable[[str, str, float], HTTPConnection] = open_connection
    ) -> None:
        self._connect = connect
        self._connections: dict[tuple[str, str, float], HTTPConnection] = {}

    def __reduce__(self) -> tuple:
        return Client, (self._connect,)

    def __call__(
        self,
        url: str,
        timeout: float,
        body: bytes | None = None,
        headers: Mapping[str, str] | None = None,
    ) -> tuple[int, Body]:
        """Send a GET, or a POST if a body is given. GET requests follow redirects without forwarding headers."""
        response = self._send(url, timeout, body, headers or {})
        for _ in range(MAX_REDIRECTS):
            if (
                body is not None
                or response.status not in REDIRECTS
                or not response.getheader("Location")
            ):
                break
            response.read()
            url = urljoin(url, response.getheader("Location"))
            response = self._send(url, timeout, None, {})
        return response.status, (
            _iter_response_chunks(response)
            if response.status == OK
            else response.read()
        )

    def _send(
        self, url: str, timeout: float, body: bytes | None, headers: Mapping[str, str]
    ) -> HTTPResponse:
        parsed_url = urlsplit(url)
        target = (parsed_url.path or "/") + (
            f"?{parsed_url.query}" if parsed_url.query else ""
        )
        pool_key = parsed_url.scheme, parsed_url.netloc, timeout
        pooled_connection = self._connections.pop(pool_key, None)
        connection = pooled_connection or self._connect(*pool_key)
        try:
            connection.request(
                "GET" if body is None else "POST",
                target,
                body,
                {"User-Agent": "foliolake", **headers},
            )
            response = connection.getresponse()
        except Exception as exc:
            connection.close()
            # The server may have closed an idle connection, so retry on a new one instead of failing the request.
            if pooled_connection and isinstance(
                exc, (ConnectionError, ImproperConnectionState)
            ):
                return self._send(url, timeout, body, headers)
            raise
        self._connections[pool_key] = connection
        return response


def _iter_response_chunks(response: HTTPResponse) -> Iterable[bytes]:
    yield from iter(lambda: response.read(CHUNK_BYTES), b"")
    if response.length:
        raise IncompleteRead(b"", response.length)
