SELECT DISTINCT list_name[9:] AS lang, entry FROM word_lists WHERE starts_with(list_name, 'lexicon_')
