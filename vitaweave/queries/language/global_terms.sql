SELECT entry AS term FROM word_lists WHERE list_name = 'global_term'
