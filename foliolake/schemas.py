"""DDL schemas for the lake's tables and inputs. NOT NULL marks a required column."""

AUDIT = "event_id string NOT NULL, paper_id string, storage_path string, status string, timestamp timestamp"
SILVER = (
    "paper_id string NOT NULL, title string, abstract string, full_text string, "
    "processed_timestamp timestamp"
)
GOLD = (
    "chunk_id string NOT NULL, paper_id string NOT NULL, title string, chunk_index int NOT NULL, "
    "chunk_text string, vector_string string, created_at timestamp"
)
GOLD_WITH_ARRAYS = f"{GOLD}, embedding array<double>"

SEARCHES = "search_id bigint NOT NULL, keyword string, max_results int, requested_at timestamp NOT NULL"
FEED_REPLIES = (
    "search_id bigint NOT NULL, attempt int NOT NULL, status_code int, body string"
)
PDF_REPLIES = (
    "url string NOT NULL, attempt int NOT NULL, status_code int, content binary"
)
EMBEDDING_REPLIES = (
    "paper_id string NOT NULL, attempt int NOT NULL, batch_offset int NOT NULL, status_code int, "
    "body string, received_at timestamp NOT NULL"
)
EMBEDDING_REJECTS = (
    "paper_id string NOT NULL, error string, rejected_at timestamp NOT NULL"
)
RAW_FILES = "storage_path string NOT NULL, content binary NOT NULL"
PAGES = "paper_id string NOT NULL, page_index int NOT NULL, page_text string"
DOCUMENTS = "doc_id bigint NOT NULL, text string"
QUESTIONS = "question_id bigint NOT NULL, question string, embedding array<double>"
SPAN_DELIVERIES = (
    "message_id bigint NOT NULL, delivery_attempt int NOT NULL, publisher string, "
    "publish_time timestamp NOT NULL, delivered_at timestamp NOT NULL, acked_at timestamp, payload string"
)
LAKE_OBJECTS = "object_key string NOT NULL, size_bytes bigint NOT NULL, created_at timestamp NOT NULL"
