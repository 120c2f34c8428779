"""Process exported JSON documents. The input schema is always ``file_name, line_no, collection_name, line_text``."""
