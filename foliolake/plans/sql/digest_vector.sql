-- The test model's vector of chunk_text.
list_transform(regexp_extract_all(sha256(chunk_text), '..'), lambda byte: (('0x' || byte)::INT - 128) / 128)
