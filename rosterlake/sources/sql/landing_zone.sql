SELECT path, content FROM landing_files
