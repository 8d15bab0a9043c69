-- uses: page_text_assemble
FROM page_text_assemble
