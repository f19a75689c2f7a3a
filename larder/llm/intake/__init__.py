"""Web crawl ingestion: archive parsing, main text extraction and licence detection."""
